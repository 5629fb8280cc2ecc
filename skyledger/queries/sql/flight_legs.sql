WITH airborne AS (
    SELECT *, coalesce(earlier.on_ground IS NOT TRUE AND time_position - earlier.t <= 4500, false) AS continues
    FROM {fixes}
    WHERE on_ground IS NOT TRUE
)
SELECT icao24, min(time_position) AS start_time, max(time_position) AS end_time, count(*) AS fixes,
       sum(if(continues, {km_from(earlier)}, 0)) AS distance_km,
       max({not_nan(baro_altitude)}) AS max_altitude,
       last(coalesce(later.on_ground AND later.t - time_position <= 4500, false) ORDER BY time_position) AS landed
FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY icao24 ORDER BY time_position) AS leg FROM airborne)
GROUP BY icao24, leg
