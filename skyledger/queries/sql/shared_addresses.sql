SELECT icao24, count(*) AS shared_polls, sum(callsigns - 1)::BIGINT AS hidden_sightings, max(callsigns) AS most_at_once
FROM (
    SELECT icao24, count(DISTINCT {normalized(callsign)}) AS callsigns
    FROM state_vectors
    WHERE icao24 IS NOT NULL
    GROUP BY snapshot_id, icao24
)
WHERE callsigns > 1
GROUP BY icao24
