SELECT * EXCLUDE (snapshot_id) REPLACE (nullif(origin_country, '') AS origin_country)
FROM {last_runs} JOIN {window_metrics} USING (snapshot_id)
