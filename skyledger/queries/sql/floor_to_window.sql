SELECT {moment(slot)} AS window_start, count(*) AS row_count
FROM (SELECT {five_minutes(time_position)} AS slot FROM silver_states)
GROUP BY ALL
