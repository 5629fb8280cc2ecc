SELECT origin_country, total_flights, avg_velocity
FROM {today_summary}
ORDER BY total_flights DESC, origin_country
LIMIT 10
