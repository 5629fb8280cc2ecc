SELECT snapshot_id, pos, icao24, reason, nullif(newest_pos, pos) AS newest_pos
FROM {screened_archive}
WHERE reason IS NOT NULL
