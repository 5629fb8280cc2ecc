SELECT *, state_count = 0 OR coalesce(state_count < baseline / 2, false) AS is_degraded
FROM (
    SELECT snapshot_id, feed, state_count,
           median(state_count) OVER (PARTITION BY feed ORDER BY snapshot_id ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING)
               AS baseline
    FROM {payloads}
)
