SELECT time_bucket(INTERVAL 30 MINUTE, {moment(snapshot_time)}) + to_minutes(30 * ahead) AS period_end, origin_country,
       count(*) AS reports, avg(velocity) FILTER (velocity BETWEEN 0 AND 350) AS avg_velocity,
       max(snapshot_time) AS last_poll_time
FROM (SELECT snapshot_time, origin_country, velocity, unnest(range(1, 49)) AS ahead FROM {named_reports})
GROUP BY ALL
