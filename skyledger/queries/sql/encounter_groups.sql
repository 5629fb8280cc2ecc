WITH RECURSIVE pairs AS {close_encounters}, links AS (
    SELECT snapshot_id, icao24_a AS icao24, icao24_b AS other FROM pairs
    UNION ALL
    SELECT snapshot_id, icao24_b, icao24_a FROM pairs
), linked AS (
    SELECT * FROM links
    UNION
    SELECT linked.snapshot_id, linked.icao24, links.other
    FROM linked JOIN links ON links.snapshot_id = linked.snapshot_id AND links.icao24 = linked.other
)
SELECT snapshot_id, icao24, min(other) AS group_icao24, count(*) AS group_size, neighbours
FROM linked
JOIN (SELECT snapshot_id, icao24, count(*) AS neighbours FROM links GROUP BY ALL) USING (snapshot_id, icao24)
GROUP BY snapshot_id, icao24, neighbours
