WITH c AS (
  SELECT Year, UniqueCarrier, count(*)::BIGINT AS operated,
         1 - (count(*) FILTER (WHERE coalesce(DepDelay, 0) >= 15 OR coalesce(ArrDelay, 0) >= 15))::DOUBLE / count(*) AS on_time_rate
  FROM flights WHERE Cancelled IS DISTINCT FROM 1 AND UniqueCarrier IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 100
)
SELECT *, (rank() OVER (PARTITION BY Year ORDER BY on_time_rate DESC))::INT AS rank FROM c
