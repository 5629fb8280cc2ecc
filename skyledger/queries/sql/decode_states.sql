SELECT snapshot_id, pos,
       {json_integer(poll_time)} AS snapshot_time,
       e[1] ->> '$' AS icao24,
       e[2] ->> '$' AS callsign,
       e[3] ->> '$' AS origin_country,
       {json_integer(e[4])} AS time_position,
       {json_integer(e[5])} AS last_contact,
       {json_number(e[6])} AS longitude,
       {json_number(e[7])} AS latitude,
       {json_number(e[8])} AS baro_altitude,
       {json_flag(e[9])} AS on_ground,
       {json_number(e[10])} AS velocity,
       {json_number(e[11])} AS true_track,
       {json_number(e[12])} AS vertical_rate,
       CASE WHEN regexp_full_match(e[13]::VARCHAR, '\[[-\d,]*\]') THEN try(e[13]::INT[]) END AS sensors,
       {json_number(e[14])} AS geo_altitude,
       e[15] ->> '$' AS squawk,
       {json_flag(e[16])} AS spi,
       try_cast({json_integer(e[17])} AS INT) AS position_source
FROM {raw_reports}
