SELECT snapshot_id, icao24, callsign, origin_country, time_position, longitude, latitude, baro_altitude,
       on_ground, velocity
FROM {screened_payloads}
WHERE reason IS NULL
