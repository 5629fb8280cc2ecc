SELECT * FROM {rolling_24h_activity} ORDER BY flights_last_24h DESC, origin_country LIMIT 10
