WITH recalled AS (
    SELECT *, last_value(if(NOT on_ground, fix, NULL) IGNORE NULLS) OVER past AS approach,
           last_value(if(on_ground, fix, NULL) IGNORE NULLS) OVER past AS stand
    FROM {fixes}
    WINDOW past AS (PARTITION BY icao24 ORDER BY time_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT floor(stand.latitude)::INT AS lat_cell, floor(stand.longitude)::INT AS lon_cell, count(*) AS stops,
       min(fix.t - approach.t)::BIGINT AS min_seconds, avg(fix.t - approach.t) AS avg_seconds
FROM recalled
WHERE NOT on_ground AND stand.t > approach.t AND fix.t - approach.t <= 86400
GROUP BY ALL
