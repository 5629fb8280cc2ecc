SELECT feed, run_date, count(silver_states.snapshot_id) AS row_count
FROM {last_runs} LEFT JOIN silver_states USING (snapshot_id)
GROUP BY ALL
