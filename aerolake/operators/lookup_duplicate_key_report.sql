SELECT 'airports' AS table_name, iata AS key_value, count(*)::BIGINT AS rows,
       count(DISTINCT (iata, airport, city, state, country, lat, long))::BIGINT AS distinct_rows
FROM airports WHERE iata IS NOT NULL GROUP BY iata HAVING count(*) >= 2
UNION ALL
SELECT 'carriers', Code, count(*)::BIGINT, count(DISTINCT (Code, Description))::BIGINT
FROM carriers WHERE Code IS NOT NULL GROUP BY Code HAVING count(*) >= 2
UNION ALL
SELECT 'plane_data', tailnum, count(*)::BIGINT,
       count(DISTINCT (tailnum, type, manufacturer, issue_date, model, status, aircraft_type, engine_type, year))::BIGINT
FROM plane_data WHERE tailnum IS NOT NULL GROUP BY tailnum HAVING count(*) >= 2
