WITH figures AS {dashboard_kpis}
SELECT 'kpi' AS section, 1 AS place, 'flights_today' AS label, flights_today AS amount,
       NULL::DOUBLE AS avg_velocity, NULL::TIMESTAMP AS last_loaded_at
FROM figures
UNION ALL SELECT 'kpi', 2, 'countries_today', countries_today, NULL, NULL FROM figures
UNION ALL SELECT 'kpi', 3, 'flights_last_24h', flights_last_24h, NULL, NULL FROM figures
UNION ALL SELECT 'kpi', 4, 'last_loaded', NULL, NULL, last_loaded_at FROM figures
UNION ALL SELECT 'today', (row_number() OVER (ORDER BY total_flights DESC, origin_country))::INT, *, NULL
          FROM {top_volume_series}
UNION ALL SELECT 'rolling', (row_number() OVER (ORDER BY flights_last_24h DESC, origin_country))::INT, *
          FROM {top_rolling_activity}
UNION ALL SELECT 'names', (row_number() OVER (ORDER BY origin_country))::INT, origin_country, NULL, NULL, NULL
          FROM {country_names}
