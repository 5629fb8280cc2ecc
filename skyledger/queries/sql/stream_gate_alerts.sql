SELECT snapshot_id, feed, landed_at, if(verdict = 'accepted', 'gate', 'silver') AS stage,
       CASE WHEN verdict <> 'accepted' THEN 'bad_payload'
            WHEN count(on_ground) = 0 THEN 'no_rows'
            WHEN count(icao24) < count(on_ground) THEN 'null_key'
            WHEN min(velocity) < 0 THEN 'negative_velocity' END AS reason,
       count(on_ground) AS rows_held
FROM bronze_snapshots JOIN {check_payload} USING (snapshot_id) LEFT JOIN {silver_transform} USING (snapshot_id)
GROUP BY snapshot_id, feed, landed_at, verdict
HAVING reason IS NOT NULL
