SELECT origin_country, total_flights, (rank() OVER (ORDER BY total_flights DESC))::INT AS rank_by_volume
FROM (
    SELECT origin_country, sum(total_flights)::BIGINT AS total_flights
    FROM {medallion_stream}
    WHERE window_start::DATE = {as_of}::DATE
    GROUP BY origin_country
)
ORDER BY rank_by_volume, origin_country
LIMIT 5
