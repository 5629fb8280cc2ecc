SELECT feed, count(*) AS polls, count(*) FILTER (state_count = 0) AS empty_polls, max(landed_at) AS last_landed_at,
       max(landed_at) FILTER (state_count > 0) AS last_usable_at,
       coalesce(last_usable_at < {as_of} - INTERVAL 40 MINUTE, true) AS is_stale
FROM {payloads}
GROUP BY feed
