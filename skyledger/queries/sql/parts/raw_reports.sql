SELECT snapshot_id, poll_time, pos, state -> '$[*]' AS e
FROM (
    SELECT snapshot_id, body -> '$.time' AS poll_time, unnest(range(len(states))) AS pos, unnest(states) AS state
    FROM {payloads}
    WHERE snapshot_id IN (SELECT snapshot_id FROM {check_payload} WHERE verdict = 'accepted')
)
