SELECT sum(flights_last_24h)::BIGINT AS total_flights FROM {rolling_24h_activity}
