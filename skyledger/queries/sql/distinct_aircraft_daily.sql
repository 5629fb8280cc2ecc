WITH seen AS (
    SELECT icao24, origin_country, {moment(time_position)}::DATE AS flight_date
    FROM {clean_states}
    WHERE icao24 IS NOT NULL AND flight_date IS NOT NULL
), days AS (
    SELECT DISTINCT icao24, flight_date FROM seen
)
SELECT flight_date, origin_country, count(*) AS sightings, count(DISTINCT icao24) AS aircraft,
       count(DISTINCT icao24) FILTER (last_date IS NULL) AS new_aircraft,
       count(DISTINCT icao24) FILTER (last_date = flight_date - 1) AS seen_day_before
FROM seen
JOIN (SELECT *, lag(flight_date) OVER (PARTITION BY icao24 ORDER BY flight_date) AS last_date FROM days)
     USING (icao24, flight_date)
GROUP BY flight_date, origin_country
