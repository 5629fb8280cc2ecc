try_cast(trunc({json_number($1)}) AS BIGINT)
