SELECT * REPLACE (if(passed, gold_flights, 0) AS gold_flights, if(passed, gold_rows, 0) AS gold_rows)
FROM (
    SELECT snapshot_id, count(*) AS raw_rows,
           count(*) FILTER (kept) AS silver_rows,
           count(DISTINCT origin_country) FILTER (kept) AS countries,
           bool_or(kept) AND count(*) FILTER (kept AND (icao24 IS NULL OR velocity < 0)) = 0 AS passed,
           count(slot) FILTER (kept) AS gold_flights,
           count(DISTINCT (origin_country, slot)) FILTER (kept AND slot IS NOT NULL) AS gold_rows
    FROM (SELECT *, reason IS NULL AS kept, {five_minutes(time_position)} AS slot FROM {screened_archive})
    GROUP BY snapshot_id
)
