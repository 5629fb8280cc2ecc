SELECT icao24, time_position, snapshot_id, latitude, longitude, {not_nan(baro_altitude)} AS baro_altitude, on_ground,
       count(*) OVER (PARTITION BY icao24) AS reports
FROM {located}
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC, snapshot_id DESC, pos) = 1
