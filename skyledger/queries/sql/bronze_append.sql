SELECT landed_at::DATE AS ingest_date, feed, count(*) AS snapshots,
       sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes
FROM bronze_snapshots
GROUP BY ALL
