SELECT snapshot_id, pos, time_position, last_contact
FROM state_vectors
WHERE (last_contact::HUGEINT - time_position > 900) IS NOT TRUE
