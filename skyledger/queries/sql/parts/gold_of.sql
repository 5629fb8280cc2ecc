SELECT snapshot_id, {moment(slot)} AS window_start, origin_country,
       count(icao24) AS total_flights,
       round_even(avg({not_nan(velocity)}) * 100, 0) / 100 AS avg_velocity,
       max({not_nan(velocity)}) AS max_velocity,
       round_even(avg({not_nan(baro_altitude)}) * 10, 0) / 10 AS avg_altitude,
       count(*) FILTER (on_ground) AS on_ground_count
FROM (SELECT *, {five_minutes(time_position)} AS slot FROM $1)
WHERE origin_country IS NOT NULL AND {moment(slot)} IS NOT NULL
GROUP BY ALL
