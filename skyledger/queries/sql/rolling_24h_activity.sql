SELECT origin_country, sum(total_flights)::BIGINT AS flights_last_24h,
       {mean_in_hundredths(avg_velocity)} AS avg_velocity_last_24h, max(load_time) AS last_loaded_at
FROM staging_metrics
WHERE window_start >= {as_of} - INTERVAL 24 HOUR
GROUP BY origin_country
