SELECT upper(trim(manufacturer)) AS normalized, count(DISTINCT manufacturer)::BIGINT AS spellings,
       count(*)::BIGINT AS planes
FROM plane_data WHERE manufacturer IS NOT NULL GROUP BY 1 HAVING count(DISTINCT manufacturer) >= 2
