-- Rounds half away from zero, in integer arithmetic on billionths.
(sign(sum({billionths($1)}))
 * ((abs(sum({billionths($1)})) + 50000000 * count({finite($1)})) // (100000000 * nullif(count({finite($1)}), 0)))
)::DOUBLE / 10
