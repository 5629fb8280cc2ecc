SELECT snapshot_id, verdict = 'accepted' AS accepted,
       if(verdict = 'accepted', state_count, 0) AS raw_rows,
       count(pos) AS after_dedup,
       count(*) FILTER (reason = 'no_signal') AS no_signal,
       count(*) FILTER (reason = 'no_country') AS no_country,
       count(*) FILTER (reason = 'too_fast') AS too_fast,
       count(*) FILTER (reason = 'stale') AS stale,
       count(pos) FILTER (reason IS NULL) AS kept
FROM {check_payload} LEFT JOIN {screened_payloads} USING (snapshot_id)
GROUP BY snapshot_id, verdict, state_count
