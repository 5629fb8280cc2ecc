SELECT (SELECT coalesce(sum(total_flights), 0)::BIGINT FROM {today_summary}) AS flights_today,
       (SELECT count(*) FROM {today_summary}) AS countries_today,
       coalesce(sum(flights_last_24h), 0)::BIGINT AS flights_last_24h,
       max(last_loaded_at) AS last_loaded_at
FROM {rolling_24h_activity}
