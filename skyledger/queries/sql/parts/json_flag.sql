CASE WHEN json_type($1) = 'BOOLEAN' THEN ($1 ->> '$') = 'true'
     WHEN json_type($1) <> 'VARCHAR' THEN {json_number($1)} <> 0 END
