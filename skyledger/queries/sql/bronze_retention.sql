SELECT snapshot_id, feed, file_name, landed_at,
       landed_at < {as_of} - INTERVAL 2 DAY AND starts_with(file_name, 'flights_') AND ends_with(file_name, '.json')
           AS removed
FROM bronze_snapshots
