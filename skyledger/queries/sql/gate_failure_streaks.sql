SELECT min(snapshot_id) AS first_snapshot_id, feed,
       arg_min(written_at, snapshot_id) AS started_at,
       arg_min(verdict, snapshot_id) AS first_verdict,
       count(*) AS failures,
       sum(row_count)::BIGINT AS rows_held,
       last(next_written_at ORDER BY snapshot_id) AS recovered_at
FROM (
    SELECT *, count(*) FILTER (verdict = 'passed') OVER polls AS passes, lead(written_at) OVER polls AS next_written_at
    FROM silver_files JOIN {quality_gate} USING (snapshot_id)
    WINDOW polls AS (PARTITION BY feed ORDER BY snapshot_id)
)
WHERE verdict <> 'passed'
GROUP BY feed, passes
