SELECT origin_country, {mean_in_hundredths(avg_velocity)} AS avg_velocity FROM staging_metrics GROUP BY origin_country
