WITH f AS (
  SELECT UniqueCarrier, Origin, Year, Month,
         (greatest(coalesce(DepDelay, 0), coalesce(ArrDelay, 0)) >= 15)::INT AS late
  FROM flights WHERE Cancelled IS DISTINCT FROM 1
), e AS (
  SELECT *, avg(late) OVER (PARTITION BY Origin, Year, Month) AS expected FROM f
)
SELECT UniqueCarrier, count(*)::BIGINT AS operated, sum(late)::BIGINT AS delayed, sum(expected) AS expected_delayed,
       CASE WHEN sum(expected) > 0 THEN sum(late) / sum(expected) END AS ratio
FROM e GROUP BY UniqueCarrier
