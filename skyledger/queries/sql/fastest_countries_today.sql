SELECT origin_country, avg_velocity FROM {today_summary} ORDER BY avg_velocity DESC NULLS LAST, origin_country LIMIT 5
