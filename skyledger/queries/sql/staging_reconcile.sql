SELECT window_start::DATE AS flight_date,
       count(*) FILTER (load_time IS NULL) AS gold_only,
       count(*) FILTER (batch_id IS NULL) AS staging_only,
       count(*) FILTER (is_equal) AS equal_keys,
       count(*) FILTER (NOT is_equal AND load_time IS NOT NULL AND batch_id IS NOT NULL) AS different_keys,
       coalesce(sum(gain), 0)::BIGINT AS flights_change
FROM (
    SELECT window_start, batch_id, load_time, g.total_flights - coalesce(s.total_flights, 0) AS gain,
           g.total_flights IS NOT DISTINCT FROM s.total_flights
               AND g.avg_velocity IS NOT DISTINCT FROM {not_nan(s.avg_velocity)}
               AND g.max_velocity IS NOT DISTINCT FROM {not_nan(s.max_velocity)}
               AND g.avg_altitude IS NOT DISTINCT FROM {not_nan(s.avg_altitude)}
               AND g.on_ground_count IS NOT DISTINCT FROM s.on_ground_count AS is_equal
    FROM {winning_lines} g FULL JOIN staging_metrics s USING (window_start, origin_country)
)
GROUP BY ALL
