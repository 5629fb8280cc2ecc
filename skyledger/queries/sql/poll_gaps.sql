WITH served AS (
    SELECT DISTINCT feed, time_bucket(INTERVAL 30 MINUTE, landed_at) AS slot FROM bronze_snapshots
), due AS (
    SELECT feed, unnest(range(min(slot), {as_of}, INTERVAL 30 MINUTE)) AS slot FROM served GROUP BY feed
), missed AS (
    SELECT *, epoch(slot) / 1800 - row_number() OVER (PARTITION BY feed ORDER BY slot) AS gap
    FROM due ANTI JOIN served USING (feed, slot)
)
SELECT feed, min(slot) AS gap_start, max(slot) + INTERVAL 30 MINUTE AS gap_end, count(*) AS missed_polls,
       gap_end = {as_of} AS ongoing
FROM missed
GROUP BY feed, gap
