SELECT snapshot_id, state_count, state_count = 0 AS is_empty FROM {payloads}
