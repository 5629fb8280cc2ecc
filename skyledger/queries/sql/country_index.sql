SELECT origin_country, total_flights AS total_flights_today, avg_velocity AS avg_velocity_today,
       peak_velocity AS peak_velocity_today, avg_altitude AS avg_altitude_today,
       total_on_ground AS on_ground_today, rank_by_volume AS rank_today,
       flights_last_24h, avg_velocity_last_24h, last_loaded_at
FROM {today_summary} FULL JOIN {rolling_24h_activity} USING (origin_country)
