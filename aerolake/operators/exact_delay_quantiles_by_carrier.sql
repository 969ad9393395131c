WITH r AS (
  SELECT UniqueCarrier, Year, ArrDelay,
         count(*) OVER (PARTITION BY UniqueCarrier, Year ORDER BY ArrDelay
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY UniqueCarrier, Year) AS legs
  FROM flights
  WHERE Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1 AND ArrDelay IS NOT NULL
    AND UniqueCarrier IS NOT NULL
)
SELECT UniqueCarrier, Year, max(legs)::BIGINT AS legs,
       min(ArrDelay) FILTER (WHERE cum >= 0.5 * legs) AS p50,
       min(ArrDelay) FILTER (WHERE cum >= 0.9 * legs) AS p90
FROM r GROUP BY ALL
