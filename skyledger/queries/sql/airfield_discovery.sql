WITH RECURSIVE parked AS (
    SELECT *, floor(latitude * 100)::INT AS y, floor(longitude * 100)::INT AS x
    FROM state_vectors
    WHERE on_ground AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), busy AS (
    SELECT y, x FROM parked GROUP BY y, x HAVING count(*) >= 3
), touching AS (
    SELECT [a.y, a.x] AS cell, [b.y, b.x] AS neighbour
    FROM busy a JOIN busy b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1
), linked AS (
    SELECT y, x, [y, x] AS cell FROM busy
    UNION
    SELECT y, x, neighbour FROM linked JOIN touching USING (cell)
)
SELECT lowest[1] AS lat_cell, lowest[2] AS lon_cell, count(DISTINCT (y, x)) AS cells, count(*) AS reports,
       count(DISTINCT icao24) AS aircraft, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM parked JOIN (SELECT y, x, min(cell) AS lowest FROM linked GROUP BY ALL) USING (y, x)
GROUP BY lowest
