SELECT *, coalesce(len(states), 0) AS state_count
FROM (
    SELECT *, CASE WHEN json_type(body, '$.states') = 'ARRAY' THEN body -> '$.states[*]' END AS states
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS body FROM bronze_snapshots)
)
