SELECT silver_states.*, feed FROM silver_states LEFT JOIN silver_files USING (snapshot_id)
