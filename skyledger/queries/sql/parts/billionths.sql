round({finite($1)} * 1e9)::HUGEINT
