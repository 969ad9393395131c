SELECT 'airports' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT iata)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE iata IS NULL)::BIGINT AS null_keys,
       (SELECT count(*) FROM (SELECT iata FROM airports WHERE iata IS NOT NULL GROUP BY iata HAVING count(*) > 1))::BIGINT AS repeated_keys
FROM airports
UNION ALL
SELECT 'carriers', count(*), count(DISTINCT Code), count(*) FILTER (WHERE Code IS NULL),
       (SELECT count(*) FROM (SELECT Code FROM carriers WHERE Code IS NOT NULL GROUP BY Code HAVING count(*) > 1))
FROM carriers
UNION ALL
SELECT 'plane_data', count(*), count(DISTINCT tailnum), count(*) FILTER (WHERE tailnum IS NULL),
       (SELECT count(*) FROM (SELECT tailnum FROM plane_data WHERE tailnum IS NOT NULL GROUP BY tailnum HAVING count(*) > 1))
FROM plane_data
