coalesce({json_flag($1)}, $1::VARCHAR NOT IN ('null', '""', '[]', '{}'), false)
