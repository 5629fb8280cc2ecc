WITH loaded AS {winning_lines}
SELECT window_start, origin_country, total_flights, avg_velocity, max_velocity, avg_altitude, on_ground_count,
       batch_id, {as_of} AS load_time
FROM loaded
UNION ALL BY NAME
SELECT * FROM staging_metrics ANTI JOIN loaded USING (window_start, origin_country)
