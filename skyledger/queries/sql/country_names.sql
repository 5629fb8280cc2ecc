SELECT origin_country FROM {country_index} ORDER BY origin_country
