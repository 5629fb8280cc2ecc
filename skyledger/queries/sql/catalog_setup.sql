SELECT 'window_metrics' AS object_name, 'staging' AS layer, 'table' AS object_kind, count(*) AS row_count,
       count(DISTINCT origin_country) AS countries, coalesce(sum(total_flights), 0)::BIGINT AS flights
FROM staging_metrics
UNION ALL
SELECT 'country_daily_summary', 'analytics', 'view', count(*),
       count(DISTINCT origin_country), coalesce(sum(total_flights), 0)::BIGINT
FROM {country_daily_summary}
UNION ALL
SELECT 'rolling_24h_activity', 'analytics', 'view', count(*),
       count(DISTINCT origin_country), coalesce(sum(flights_last_24h), 0)::BIGINT
FROM {rolling_24h_activity}
