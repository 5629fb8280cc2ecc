SELECT * FROM $1
QUALIFY NOT bool_or(icao24 IS NULL OR coalesce(velocity < 0, false)) OVER (PARTITION BY snapshot_id)
