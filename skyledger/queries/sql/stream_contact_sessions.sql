WITH marked AS (
    SELECT *, last_contact::HUGEINT - lag(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact) AS silence
    FROM state_vectors
    WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL
)
SELECT icao24, min(last_contact) AS first_contact, max(last_contact) AS final_contact, count(*) AS reports,
       count(*) FILTER (on_ground) AS ground_reports
FROM (SELECT *, count(*) FILTER (silence > 4500) OVER (PARTITION BY icao24 ORDER BY last_contact) AS breaks FROM marked)
GROUP BY icao24, breaks
