SELECT snapshot_id, pos, icao24, last_contact, time_position, callsign, origin_country,
       {not_nan(velocity)} AS velocity, count(*) OVER (PARTITION BY snapshot_id, icao24) AS reports
FROM state_vectors
QUALIFY row_number() OVER (PARTITION BY snapshot_id, icao24 ORDER BY last_contact DESC NULLS LAST, pos) = 1
