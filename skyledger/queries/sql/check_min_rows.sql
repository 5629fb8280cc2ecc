SELECT snapshot_id, row_count, row_count > 0 AS passed FROM {quality_gate}
