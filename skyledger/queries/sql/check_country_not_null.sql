SELECT snapshot_id, null_countries, null_countries = 0 AS passed FROM {quality_gate}
