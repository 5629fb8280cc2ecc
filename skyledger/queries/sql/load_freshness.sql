SELECT max(last_loaded_at) AS last_loaded_at,
       coalesce(max(last_loaded_at) < {as_of} - INTERVAL 40 MINUTE, true) AS is_stale
FROM {rolling_24h_activity}
