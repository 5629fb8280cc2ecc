SELECT * EXCLUDE (batch_id) FROM {stream_staging_upsert}
