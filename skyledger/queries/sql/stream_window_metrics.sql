SELECT {moment(slot)} AS window_start, origin_country, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
       avg(speed) AS avg_velocity, max(speed) AS max_velocity
FROM (SELECT *, {five_minutes(time_position)} AS slot, {not_nan(velocity)} AS speed FROM {named_reports})
WHERE icao24 IS NOT NULL AND abs(time_position::HUGEINT - snapshot_time) <= 3600 AND (speed > 350) IS NOT TRUE
GROUP BY ALL
