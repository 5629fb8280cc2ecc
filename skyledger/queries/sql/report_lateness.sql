SELECT poll_hour, len(delays) AS reports,
       delays[(len(delays) * 50 + 99) // 100] AS p50_delay,
       delays[(len(delays) * 95 + 99) // 100] AS p95_delay,
       delays[(len(delays) * 99 + 99) // 100] AS p99_delay,
       delays[-1] AS max_delay,
       len([delay FOR delay IN delays IF delay > 1800]) AS late_reports,
       len([delay FOR delay IN delays IF delay < 0]) AS future_reports
FROM (
    SELECT date_trunc('hour', {moment(snapshot_time)}) AS poll_hour,
           list_sort(list(snapshot_time - time_position)) AS delays
    FROM state_vectors
    WHERE time_position IS NOT NULL
    GROUP BY ALL
)
