WITH ranked AS {rank_by_volume}
SELECT own.*,
       own.total_flights / nullif(sum(own.total_flights) OVER (PARTITION BY own.flight_date), 0) AS traffic_share,
       own.total_flights - past.total_flights AS flights_change,
       past.rank_by_volume - own.rank_by_volume AS places_gained
FROM ranked own
LEFT JOIN ranked past ON past.origin_country = own.origin_country AND past.flight_date = own.flight_date - 1
