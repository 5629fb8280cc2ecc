-- The newest report of each aircraft in each payload, with the first rule that it breaks.
SELECT *, CASE WHEN silent THEN 'no_signal'
               WHEN origin_country IS NULL THEN 'no_country'
               WHEN velocity > 350 THEN 'too_fast'
               WHEN last_contact::HUGEINT - time_position > 900 THEN 'stale' END AS reason
FROM (
    SELECT d.* REPLACE (
               {normalized(callsign)} AS callsign,
               {normalized(origin_country)} AS origin_country,
               {json_truthy(e[9])} AS on_ground),
           (e[8] ->> '$') IS NULL AND (e[10] ->> '$') IS NULL AS silent
    FROM {decode_states} d JOIN {raw_reports} USING (snapshot_id, pos)
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, icao24 ORDER BY {json_number(e[5])} DESC NULLS LAST, last_contact DESC NULLS LAST, pos
    ) = 1
)
