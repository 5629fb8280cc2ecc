SELECT snapshot_id, negative_velocities, negative_velocities = 0 AS passed FROM {quality_gate}
