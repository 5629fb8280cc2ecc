SELECT snapshot_id, pos,
       {json_number(e[4])} AS time_position,
       {json_number(e[5])} AS last_contact,
       {json_number(e[6])} AS longitude,
       {json_number(e[7])} AS latitude,
       {json_number(e[8])} AS baro_altitude,
       {json_number(e[10])} AS velocity
FROM {raw_reports}
