WITH counted AS (
    SELECT *, count(*) FILTER (NOT on_ground) OVER (PARTITION BY icao24 ORDER BY time_position) AS flown
    FROM {fixes}
), trips AS (
    SELECT icao24, lag(floor(latitude)::INT) OVER stops AS from_lat, lag(floor(longitude)::INT) OVER stops AS from_lon,
           floor(latitude)::INT AS to_lat, floor(longitude)::INT AS to_lon,
           fix.t - lag(fix.t) OVER stops AS duration, flown > lag(flown) OVER stops AS flew
    FROM counted
    WHERE on_ground
    WINDOW stops AS (PARTITION BY icao24 ORDER BY time_position)
)
SELECT from_lat, from_lon, to_lat, to_lon, count(*) AS trips, count(DISTINCT icao24) AS aircraft,
       min(duration)::BIGINT AS min_seconds
FROM trips
WHERE flew AND duration <= 86400 AND (from_lat <> to_lat OR from_lon <> to_lon)
GROUP BY ALL
