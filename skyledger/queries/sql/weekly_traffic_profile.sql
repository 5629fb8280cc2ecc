SELECT *, median_flights = max(median_flights) OVER (PARTITION BY origin_country) AS is_peak
FROM (
    SELECT origin_country, isodow(window_start)::INT AS day_of_week, hour(window_start)::INT AS hour_of_day,
           count(*) AS windows, avg(total_flights) AS mean_flights, median(total_flights) AS median_flights,
           sum(on_ground_count) / nullif(sum(total_flights), 0) AS ground_share
    FROM staging_metrics
    GROUP BY ALL
)
