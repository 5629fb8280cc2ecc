SELECT count(*) AS countries FROM {rolling_24h_activity}
