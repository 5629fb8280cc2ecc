-- Of a position's copies the stream emits the first to arrive; this holds when they arrive in order.
SELECT icao24, time_position, snapshot_id, pos, latitude, longitude
FROM state_vectors
WHERE icao24 IS NOT NULL AND abs(time_position::HUGEINT - snapshot_time) <= 3600
QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY snapshot_id, pos) = 1
