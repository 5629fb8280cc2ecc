SELECT *, (rank() OVER (PARTITION BY flight_date ORDER BY total_flights DESC))::INT AS rank_by_volume
FROM (
    SELECT window_start::DATE AS flight_date, origin_country,
           sum(total_flights)::BIGINT AS total_flights,
           {mean_in_hundredths(avg_velocity)} AS avg_velocity,
           max({finite(max_velocity)}) AS peak_velocity,
           {mean_in_tenths(avg_altitude)} AS avg_altitude,
           sum(on_ground_count)::BIGINT AS total_on_ground
    FROM $1
    GROUP BY 1, 2
)
