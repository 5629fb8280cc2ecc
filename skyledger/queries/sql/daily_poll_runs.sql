WITH polls AS (
    SELECT snapshot_id, feed, landed_at::DATE AS run_date, status, silver_rows, gold_rows
    FROM {medallion_resume} JOIN bronze_snapshots USING (snapshot_id)
),
cleaned AS {silver_transform},
flights AS (SELECT snapshot_id, sum(total_flights)::BIGINT AS gold_flights FROM {gold_of(cleaned)} GROUP BY snapshot_id)
SELECT feed, run_date, count(*) AS runs,
       count(*) FILTER (status = 'rejected') AS failed_silver,
       count(*) FILTER (status = 'held') AS failed_gate,
       max(snapshot_id) FILTER (status <> 'rejected') AS silver_snapshot_id,
       arg_max(silver_rows, snapshot_id) FILTER (status <> 'rejected') AS silver_rows,
       max(snapshot_id) FILTER (status = 'loaded') AS gold_snapshot_id,
       arg_max(gold_rows, snapshot_id) FILTER (status = 'loaded') AS gold_rows,
       arg_max(coalesce(gold_flights, 0), snapshot_id) FILTER (status = 'loaded') AS gold_flights
FROM polls LEFT JOIN flights USING (snapshot_id)
GROUP BY feed, run_date
