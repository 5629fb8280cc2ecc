WITH silver AS {silver_transform}
SELECT * EXCLUDE (snapshot_id), {as_of} AS load_time FROM {staging_of(silver)}
