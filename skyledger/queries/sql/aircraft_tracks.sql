SELECT icao24, time_position, row_number() OVER track AS fix_no, latitude, longitude,
       (time_position - earlier.t)::BIGINT AS gap_seconds,
       {km_from(earlier)} AS step_km,
       coalesce(sum({km_from(earlier)}) OVER track, 0) AS total_km
FROM {fixes}
WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
