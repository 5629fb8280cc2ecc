SELECT search_id, count(window_start) AS windows, coalesce(sum(total_flights), 0)::BIGINT AS flights_last_24h,
       max(load_time) AS last_loaded_at
FROM country_searches
LEFT JOIN staging_metrics
       ON lower(origin_country) = nullif(lower({stripped(search_text)}), '')
      AND window_start BETWEEN searched_at - INTERVAL 24 HOUR AND searched_at
      AND load_time <= searched_at
GROUP BY search_id
