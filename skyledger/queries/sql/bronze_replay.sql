WITH usual AS (
    SELECT * FROM {screened_payloads} WHERE reason IS NULL
), stricter AS (
    SELECT * FROM usual WHERE (last_contact::HUGEINT - time_position > 600 OR baro_altitude > 15000) IS NOT TRUE
), passed_before AS {passing(usual)}, passed_after AS {passing(stricter)}
SELECT snapshot_id, window_start, origin_country,
       coalesce(b.total_flights, 0) AS flights_before, coalesce(a.total_flights, 0) AS flights_after
FROM {gold_of(passed_before)} b FULL JOIN {gold_of(passed_after)} a USING (snapshot_id, window_start, origin_country)
WHERE flights_before <> flights_after
