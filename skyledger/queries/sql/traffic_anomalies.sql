WITH levels AS (
    SELECT window_start::DATE AS flight_date, origin_country, median(total_flights) AS day_level
    FROM staging_metrics
    GROUP BY ALL
), compared AS (
    SELECT own.*, median(past.day_level) AS baseline, count(*)::INT AS baseline_days
    FROM levels own JOIN levels past USING (origin_country)
    WHERE own.flight_date - past.flight_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, if(day_level > 2 * baseline, 'surge', 'drop') AS direction
FROM compared
WHERE baseline_days >= 7 AND (day_level > 2 * baseline OR day_level < baseline / 2)
