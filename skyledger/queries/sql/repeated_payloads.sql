SELECT snapshot_id, feed,
       first_value(snapshot_id) OVER copies AS first_snapshot_id,
       first_value(landed_at) OVER copies AS first_landed_at,
       row_number() OVER copies - 1 AS repeat_no
FROM bronze_snapshots
WHERE payload IS NOT NULL
WINDOW copies AS (PARTITION BY feed, payload ORDER BY snapshot_id)
QUALIFY repeat_no > 0
