WITH marked AS (
    SELECT *, origin_country IS DISTINCT FROM lag(origin_country) OVER polls AS changed,
           lead(snapshot_id) OVER polls IS NULL AS is_last
    FROM {clean_states}
    WHERE icao24 IS NOT NULL
    WINDOW polls AS (PARTITION BY icao24 ORDER BY snapshot_id)
)
SELECT icao24, version_no, origin_country, min(snapshot_id) AS first_snapshot_id,
       max(snapshot_id) AS last_snapshot_id, count(*) AS sightings, bool_or(is_last) AS is_current
FROM (SELECT *, (sum(changed::INT) OVER (PARTITION BY icao24 ORDER BY snapshot_id))::INT AS version_no FROM marked)
GROUP BY ALL
