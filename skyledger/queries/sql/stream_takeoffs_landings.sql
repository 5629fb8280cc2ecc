SELECT icao24, snapshot_id, if(on_ground, 'landing', 'takeoff') AS event,
       lag(snapshot_id) OVER polls AS previous_snapshot_id, snapshot_time
FROM (
    SELECT * FROM state_vectors
    WHERE icao24 IS NOT NULL AND on_ground IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, icao24 ORDER BY last_contact DESC NULLS LAST, pos) = 1
)
WINDOW polls AS (PARTITION BY icao24 ORDER BY snapshot_id)
QUALIFY on_ground <> lag(on_ground) OVER polls
