WITH track AS {fixes}, gaps AS (
    SELECT *, unnest(range(({five_minutes(time_position)} + 300)::BIGINT, later.t::BIGINT, 300)) AS grid_time
    FROM track
    WHERE later.t - time_position <= 4500
), filled AS (
    SELECT icao24, grid_time, (grid_time - time_position) / (later.t - time_position) AS part,
           later.longitude - longitude AS turn,
           latitude + (later.latitude - latitude) * part AS lat,
           longitude + (turn - if(abs(turn) > 180, 360 * sign(turn), 0)) * part AS lon
    FROM gaps
)
SELECT icao24, time_position AS grid_time, latitude, longitude, false AS interpolated
FROM track
WHERE time_position % 300 = 0
UNION ALL
SELECT icao24, grid_time, lat, if(abs(turn) > 180, lon - 360 * floor((lon + 180) / 360), lon), true FROM filled
