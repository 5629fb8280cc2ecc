2 * 6371 * asin(sqrt(
    CASE WHEN $1 IS NOT NULL THEN least(1,
        pow(sin(radians(latitude - $1.latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians($1.latitude)) * pow(sin(radians(longitude - $1.longitude) / 2), 2))
    END))
