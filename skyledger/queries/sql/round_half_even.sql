SELECT snapshot_id, round_even(avg({not_nan(velocity)}) * 100, 0) / 100 AS avg_velocity
FROM silver_states
GROUP BY snapshot_id
