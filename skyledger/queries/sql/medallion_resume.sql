WITH silver AS {silver_transform}, passed AS {passing(silver)}, gold AS {gold_of(passed)}, won AS {staging_of(silver)}
SELECT snapshot_id,
       CASE WHEN verdict <> 'accepted' THEN 'rejected'
            WHEN snapshot_id IN (SELECT snapshot_id FROM passed) THEN 'loaded'
            ELSE 'held' END AS status,
       (SELECT count(*) FROM silver WHERE snapshot_id = p.snapshot_id) AS silver_rows,
       (SELECT count(*) FROM gold WHERE snapshot_id = p.snapshot_id) AS gold_rows,
       (SELECT count(*) FROM won WHERE snapshot_id = p.snapshot_id) AS staging_rows,
       coalesce((SELECT sum(total_flights) FROM won WHERE snapshot_id = p.snapshot_id), 0)::BIGINT AS staging_flights
FROM {check_payload} p
