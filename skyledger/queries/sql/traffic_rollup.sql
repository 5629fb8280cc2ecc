SELECT ['month_country', 'month', 'country', 'all'][1 + grouping(month_start, origin_country)] AS level,
       month_start, origin_country, count(*) AS windows,
       sum(total_flights)::BIGINT AS total_flights,
       sum(on_ground_count)::BIGINT AS total_on_ground,
       sum({finite(avg_velocity)} * total_flights) / nullif(sum(total_flights) FILTER (isfinite(avg_velocity)), 0)
           AS weighted_velocity,
       max({finite(max_velocity)}) AS peak_velocity
FROM (SELECT *, date_trunc('month', window_start)::DATE AS month_start FROM staging_metrics)
GROUP BY CUBE (month_start, origin_country)
HAVING count(*) > 0
