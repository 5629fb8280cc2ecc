SELECT snapshot_id, null_keys, null_keys = 0 AS passed FROM {quality_gate}
