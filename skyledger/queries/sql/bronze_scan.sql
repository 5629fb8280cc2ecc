SELECT snapshot_id, landed_at, {json_integer(poll_time)} AS snapshot_time, state_count
FROM (SELECT *, body -> '$.time' AS poll_time FROM {payloads})
