CASE WHEN $1 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(($1)::BIGINT * 1000000) END
