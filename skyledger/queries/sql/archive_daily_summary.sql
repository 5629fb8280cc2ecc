WITH silver AS {clean_states}, loaded AS {staging_of(silver)}
SELECT * FROM {daily_summary_of(loaded)}
