WITH per_batch AS (
    SELECT *, (total_flights, avg_velocity, max_velocity, avg_altitude, on_ground_count) AS measures
    FROM {conform_gold}
    WHERE loadable
    QUALIFY line_no = max(line_no) OVER (PARTITION BY window_start, origin_country, batch_id)
), openings AS (
    SELECT * FROM per_batch
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY window_start, origin_country ORDER BY batch_id)
)
SELECT window_start, origin_country, (row_number() OVER versions)::INT AS version_no, batch_id,
       total_flights, avg_velocity, max_velocity, avg_altitude, on_ground_count,
       produced_at AS valid_from, lead(produced_at) OVER versions AS valid_to
FROM openings
WINDOW versions AS (PARTITION BY window_start, origin_country ORDER BY batch_id)
