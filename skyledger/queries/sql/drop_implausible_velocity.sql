SELECT snapshot_id, pos, velocity FROM {screened_archive} WHERE (velocity > 350) IS NOT TRUE
