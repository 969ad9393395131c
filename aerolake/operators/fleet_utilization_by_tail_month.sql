SELECT TailNum, make_date(Year, Month, 1) AS flight_month, count(*)::BIGINT AS legs,
       sum(CRSElapsedTime) AS block_minutes, count(DISTINCT UniqueCarrier)::BIGINT AS carriers
FROM flights WHERE Cancelled IS DISTINCT FROM 1 AND TailNum IS NOT NULL GROUP BY ALL
