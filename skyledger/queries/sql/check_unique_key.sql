SELECT snapshot_id, duplicate_keys, duplicate_keys = 0 AS passed FROM {quality_gate}
