SELECT snapshot_id, pos, {json_truthy(e[9])} AS on_ground FROM {raw_reports}
