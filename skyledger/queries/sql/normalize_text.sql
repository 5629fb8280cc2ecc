SELECT spelling, count(*) AS reports, {normalized(spelling)} AS origin_country
FROM (SELECT origin_country AS spelling FROM state_vectors)
GROUP BY spelling
