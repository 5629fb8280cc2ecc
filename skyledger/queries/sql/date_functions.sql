SELECT snapshot_id, landed_at::DATE AS ingest_date, strftime(landed_at, '%Y%m%d%H%M%S') AS stamp,
       landed_at::DATE = {as_of}::DATE AS is_today, landed_at >= {as_of} - INTERVAL 24 HOUR AS in_last_24h
FROM bronze_snapshots
