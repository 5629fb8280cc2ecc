SELECT feed, run_date,
       nullif(icao24, '') AS icao24,
       nullif(callsign, '') AS callsign,
       nullif(origin_country, '') AS origin_country,
       time_position,
       {not_nan(longitude)} AS longitude,
       {not_nan(latitude)} AS latitude,
       {not_nan(baro_altitude)} AS baro_altitude,
       on_ground,
       {not_nan(velocity)} AS velocity
FROM silver_states JOIN {last_runs} USING (snapshot_id)
