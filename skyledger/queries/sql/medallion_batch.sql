WITH loaded AS {medallion_stream}
SELECT * FROM loaded
UNION ALL BY NAME
SELECT * FROM staging_metrics ANTI JOIN loaded USING (window_start, origin_country)
