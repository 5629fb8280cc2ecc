SELECT * FROM {country_daily_summary} WHERE flight_date = {as_of}::DATE ORDER BY total_flights DESC, origin_country
