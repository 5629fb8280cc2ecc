SELECT *, window_start IS NOT NULL AND origin_country IS NOT NULL AS loadable
FROM (
    SELECT DISTINCT batch_id, line_no, produced_at,
           CASE WHEN regexp_full_match(window_start, '\d{1,10}')
                THEN make_timestamp(try_cast(window_start AS BIGINT) * 1000000)
                WHEN regexp_full_match(window_start, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND NOT starts_with(window_start, '0000')
                THEN try_cast(window_start AS TIMESTAMP) END AS window_start,
           origin_country, total_flights,
           {not_nan(avg_velocity)} AS avg_velocity,
           {not_nan(max_velocity)} AS max_velocity,
           {not_nan(avg_altitude)} AS avg_altitude,
           on_ground_count
    FROM gold_batches
)
