SELECT snapshot_id, feed, landed_at::DATE AS ingest_date,
       strftime(landed_at, 'flights_%Y%m%d%H%M%S.json') AS landed_name,
       sha256(payload) AS payload_sha256, state_count, state_count = 0 AS is_empty
FROM {payloads}
