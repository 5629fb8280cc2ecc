SELECT flight_date, origin_country, total_flights, rank_by_volume FROM {country_daily_summary}
