SELECT Origin, Dest, Year, count(DISTINCT UniqueCarrier)::BIGINT AS carriers, count(*)::BIGINT AS legs
FROM flights WHERE Cancelled IS DISTINCT FROM 1 GROUP BY ALL
