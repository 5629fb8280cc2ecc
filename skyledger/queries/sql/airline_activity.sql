WITH steps AS (
    SELECT icao24, {moment(time_position)}::DATE AS flight_date,
           regexp_extract({normalized(callsign)}, '^([A-Z]{3})\d', 1) AS airline,
           time_position - earlier.t AS duration, {km_from(earlier)} AS km,
           coalesce(earlier.on_ground IS NOT TRUE AND duration <= 4500, false) AS continues,
           continues AND km * 1000 <= duration * 350 AS flown
    FROM {fixes}
    WHERE on_ground IS NOT TRUE
)
SELECT flight_date, airline, count(DISTINCT icao24) AS aircraft, count(*) FILTER (NOT continues) AS flights,
       sum(if(flown, duration, 0))::BIGINT AS flown_seconds, sum(if(flown, km, 0)) AS flown_km
FROM steps
WHERE flight_date IS NOT NULL AND airline <> ''
GROUP BY ALL
