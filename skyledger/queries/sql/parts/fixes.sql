SELECT *, lag(fix) OVER track AS earlier, lead(fix) OVER track AS later
FROM (
    SELECT *, struct_pack(t := time_position::HUGEINT, latitude, longitude, on_ground) AS fix
    FROM {located}
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY snapshot_id, pos) = 1
)
WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
