SELECT origin_country, rank_by_volume, coalesce(total_flights, 0) AS flights_today, flights_last_24h
FROM {rolling_24h_activity} LEFT JOIN {today_summary} USING (origin_country)
