nullif(nullif({stripped($1)}, ''), 'None')
