SELECT snapshot_id, count(*) AS row_count FROM silver_states GROUP BY snapshot_id
