SELECT search_id,
       CASE WHEN coalesce(term, '') = '' THEN 'blank'
            WHEN lower(origin_country) = term THEN 'exact'
            WHEN origin_country IS NOT NULL THEN 'prefix'
            ELSE 'no_data' END AS outcome,
       origin_country, total_flights_today, flights_last_24h
FROM (SELECT search_id, lower({stripped(search_text)}) AS term FROM country_searches)
LEFT JOIN {country_index} ON term <> '' AND starts_with(lower(origin_country), term)
QUALIFY row_number() OVER (
    PARTITION BY search_id
    ORDER BY lower(origin_country) = term DESC, total_flights_today DESC NULLS LAST,
             if(total_flights_today IS NULL, flights_last_24h, 0) DESC, origin_country) = 1
