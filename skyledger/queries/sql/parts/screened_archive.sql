-- Every archived report, normalized, with the first rule that it breaks.
SELECT *, CASE WHEN pos <> newest_pos THEN 'duplicate'
               WHEN velocity IS NULL AND baro_altitude IS NULL THEN 'no_signal'
               WHEN origin_country IS NULL THEN 'no_country'
               WHEN velocity > 350 THEN 'too_fast'
               WHEN last_contact::HUGEINT - time_position > 900 THEN 'stale' END AS reason
FROM (
    SELECT snapshot_id, pos, icao24,
           {normalized(callsign)} AS callsign,
           {normalized(origin_country)} AS origin_country,
           time_position, last_contact,
           {not_nan(longitude)} AS longitude,
           {not_nan(latitude)} AS latitude,
           {not_nan(baro_altitude)} AS baro_altitude,
           coalesce(on_ground, false) AS on_ground,
           {not_nan(velocity)} AS velocity,
           first_value(pos) OVER (PARTITION BY snapshot_id, icao24 ORDER BY last_contact DESC NULLS LAST, pos)
               AS newest_pos
    FROM state_vectors
)
