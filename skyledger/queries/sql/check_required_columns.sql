SELECT snapshot_id, missing_columns, len(missing_columns) = 0 AS passed FROM {quality_gate}
