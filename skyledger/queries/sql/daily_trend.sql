SELECT window_start::DATE AS flight_date, sum(total_flights)::BIGINT AS total_flights
FROM staging_metrics
GROUP BY ALL
ORDER BY flight_date
