SELECT poll_date, field_name,
       count(*) - count(reading) AS null_count,
       count(reading) - count(known) AS non_finite_count,
       count(known) AS finite_count,
       count(DISTINCT known) AS distinct_count,
       min(known) AS min_value, max(known) AS max_value, avg(known) AS mean_value, stddev_pop(known) AS stddev_value
FROM (
    SELECT {moment(snapshot_time)}::DATE AS poll_date, field_name, reading, {finite(reading)} AS known
    FROM state_vectors UNPIVOT INCLUDE NULLS (
        reading FOR field_name
        IN (longitude, latitude, baro_altitude, velocity, true_track, vertical_rate, geo_altitude))
)
GROUP BY ALL
