SELECT own.window_start, origin_country, count(*) AS windows, sum(past.total_flights)::BIGINT AS flights_last_24h,
       {mean_in_hundredths(past.avg_velocity)} AS avg_velocity_last_24h
FROM staging_metrics own JOIN staging_metrics past USING (origin_country)
WHERE past.window_start BETWEEN own.window_start - INTERVAL 24 HOUR AND own.window_start
GROUP BY own.window_start, origin_country
