SELECT snapshot_id, pos, origin_country FROM {named_reports}
