SELECT CASE grouping(Year, Month, UniqueCarrier)
         WHEN 0 THEN 'carrier_month' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       Year, Month, UniqueCarrier,
       count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE Cancelled = 1)::BIGINT AS cancelled,
       count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1
                          AND (coalesce(DepDelay, 0) >= 15 OR coalesce(ArrDelay, 0) >= 15))::BIGINT AS delayed
FROM flights GROUP BY ROLLUP (Year, Month, UniqueCarrier)
