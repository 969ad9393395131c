SELECT 'origin' AS kind, Origin AS code, count(*)::BIGINT AS flights FROM flights
WHERE Origin IS NOT NULL AND Origin NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'dest', Dest, count(*)::BIGINT FROM flights
WHERE Dest IS NOT NULL AND Dest NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'carrier', UniqueCarrier, count(*)::BIGINT FROM flights
WHERE UniqueCarrier IS NOT NULL AND UniqueCarrier NOT IN (SELECT Code FROM carriers WHERE Code IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'tail', TailNum, count(*)::BIGINT FROM flights
WHERE TailNum IS NOT NULL AND TailNum NOT IN (SELECT tailnum FROM plane_data WHERE tailnum IS NOT NULL) GROUP BY ALL
