SELECT * FROM {daily_summary_of(staging_metrics)}
