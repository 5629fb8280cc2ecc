SELECT ingest_date, field_index::INT AS field_index,
       CASE coalesce(json_type(entry), 'NULL')
           WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS entries, count(DISTINCT snapshot_id) AS snapshots, min(snapshot_id) AS first_snapshot_id
FROM (
    SELECT snapshot_id, ingest_date,
           unnest(range(json_array_length(state)::BIGINT)) AS field_index, unnest(state -> '$[*]') AS entry
    FROM (SELECT snapshot_id, landed_at::DATE AS ingest_date, unnest(states) AS state FROM {payloads})
    WHERE json_type(state) = 'ARRAY'
)
GROUP BY ALL
