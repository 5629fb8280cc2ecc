SELECT snapshot_id, pos, velocity, baro_altitude
FROM {screened_archive}
WHERE velocity IS NOT NULL OR baro_altitude IS NOT NULL
