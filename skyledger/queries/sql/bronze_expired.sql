SELECT snapshot_id, feed, file_name, landed_at FROM {bronze_retention} WHERE removed
