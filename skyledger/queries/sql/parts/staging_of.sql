-- The staging table after gating, aggregating and loading some silver rows into an empty one.
WITH released AS {passing($1)}
SELECT * FROM {gold_of(released)}
QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY window_start, origin_country)
