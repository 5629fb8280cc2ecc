SELECT snapshot_id, pos, icao24 FROM {decode_states}
