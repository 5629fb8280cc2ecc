SELECT icao24, time_position, snapshot_id, latitude, longitude,
       {km_from(earlier)} * 1000 / (time_position - earlier.t) AS speed_in,
       {km_from(later)} * 1000 / (later.t - time_position) AS speed_out
FROM {fixes}
WHERE speed_in > 350 AND speed_out > 350
