SELECT * FROM state_vectors
WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
