SELECT * EXCLUDE (pos), count(*) OVER copies AS times_seen, max(snapshot_id) OVER copies AS last_snapshot_id
FROM {clean_states}
WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
WINDOW copies AS (PARTITION BY icao24, time_position)
QUALIFY snapshot_id = min(snapshot_id) OVER copies
