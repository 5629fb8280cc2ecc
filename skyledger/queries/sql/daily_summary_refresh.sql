WITH after_load AS {staging_upsert}
SELECT *, flight_date IN (SELECT window_start::DATE FROM {winning_lines}) AS refreshed
FROM {daily_summary_of(after_load)}
