SELECT snapshot_id,
       CASE WHEN row_count = 0 THEN 'no_rows'
            WHEN len(missing_columns) > 0 THEN 'missing_columns'
            WHEN duplicate_keys > 0 THEN 'duplicate_key'
            WHEN null_keys > 0 THEN 'null_key'
            WHEN negative_velocities > 0 THEN 'negative_velocity'
            WHEN null_countries > 0 THEN 'null_country'
            ELSE 'passed' END AS verdict,
       * EXCLUDE (snapshot_id)
FROM (
    SELECT f.snapshot_id,
           count(s.snapshot_id) AS row_count,
           [name FOR name IN ['icao24', 'origin_country', 'velocity', 'on_ground', 'time_position']
                 IF NOT list_contains(column_names, name)] AS missing_columns,
           count(s.snapshot_id) - count(DISTINCT [icao24]) FILTER (s.snapshot_id IS NOT NULL) AS duplicate_keys,
           count(s.snapshot_id) - count(icao24) AS null_keys,
           count(*) FILTER (velocity < 0) AS negative_velocities,
           count(s.snapshot_id) - count(origin_country) AS null_countries,
           count(DISTINCT origin_country) AS countries
    FROM silver_files f LEFT JOIN silver_states s ON f.snapshot_id = s.snapshot_id
    GROUP BY f.snapshot_id, column_names
)
