WITH placed AS (
    SELECT *, {moment(time_position)}::DATE AS flight_date,
           floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell
    FROM {clean_states}
    WHERE flight_date IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT flight_date, lat_cell, lon_cell, count(*) AS sightings, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (on_ground) AS on_ground_count, avg(baro_altitude) AS avg_altitude,
       first(origin_country ORDER BY of_country DESC, origin_country) AS top_country
FROM (SELECT *, count(*) OVER (PARTITION BY flight_date, lat_cell, lon_cell, origin_country) AS of_country FROM placed)
GROUP BY flight_date, lat_cell, lon_cell
