SELECT origin_country, total_flights, rank_by_volume
FROM {today_summary}
ORDER BY rank_by_volume, origin_country
LIMIT 5
