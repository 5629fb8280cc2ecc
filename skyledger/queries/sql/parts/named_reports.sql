SELECT * FROM (SELECT * REPLACE ({normalized(origin_country)} AS origin_country) FROM state_vectors)
WHERE origin_country IS NOT NULL
