WITH polls AS (
    SELECT icao24, alarms.squawk, snapshot_time, callsign, state_vectors.squawk = alarms.squawk AS is_sent
    FROM state_vectors
    JOIN (SELECT DISTINCT icao24, squawk FROM state_vectors WHERE squawk IN ('7500', '7600', '7700')) alarms USING (icao24)
    WHERE state_vectors.squawk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao24, alarms.squawk, snapshot_time ORDER BY is_sent DESC, snapshot_id, pos) = 1
), marked AS (
    SELECT *, snapshot_time - lag(snapshot_time) OVER in_order > 4500 OR NOT lag(is_sent) OVER in_order AS is_start
    FROM polls WINDOW in_order AS (PARTITION BY icao24, squawk ORDER BY snapshot_time)
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY icao24, squawk ORDER BY snapshot_time) AS episode
    FROM marked
)
SELECT icao24, squawk,
       CASE squawk WHEN '7500' THEN 'unlawful_interference' WHEN '7600' THEN 'radio_failure'
                   ELSE 'general_emergency' END AS meaning,
       first({normalized(callsign)} ORDER BY snapshot_time) AS callsign,
       min(snapshot_time) AS first_poll_time, max(snapshot_time) AS last_poll_time, count(*) AS polls
FROM numbered
WHERE is_sent
GROUP BY icao24, squawk, episode
