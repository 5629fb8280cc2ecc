SELECT feed, written_at::DATE AS run_date, max(snapshot_id) AS snapshot_id FROM silver_files GROUP BY ALL
