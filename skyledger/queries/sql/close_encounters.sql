WITH airborne AS (
    SELECT * FROM {clean_states}
    WHERE NOT on_ground AND isfinite(baro_altitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT snapshot_id, icao24 AS icao24_a, other.icao24 AS icao24_b, {km_from(other)} AS distance_km,
       abs(baro_altitude - other.baro_altitude) AS altitude_gap
FROM airborne JOIN (SELECT snapshot_id, airborne AS other FROM airborne) USING (snapshot_id)
WHERE icao24 < other.icao24 AND abs(time_position::HUGEINT - other.time_position) <= 60
  AND altitude_gap < 300 AND distance_km < 10
