SELECT batch_id, line_no,
       {not_nan(avg_velocity)} AS avg_velocity,
       {not_nan(max_velocity)} AS max_velocity,
       {not_nan(avg_altitude)} AS avg_altitude
FROM gold_batches
