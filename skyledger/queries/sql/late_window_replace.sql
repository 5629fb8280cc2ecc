SELECT window_start, origin_country, batch_id, total_flights, avg_velocity, max_velocity, avg_altitude,
       on_ground_count, deliveries, peak_flights, peak_flights - total_flights AS flights_lost
FROM {winning_lines}
JOIN (
    SELECT window_start, origin_country, count(DISTINCT batch_id) AS deliveries, max(total_flights) AS peak_flights
    FROM {conform_gold}
    GROUP BY ALL
) USING (window_start, origin_country)
