WITH y AS (
  SELECT 'cancelled' AS outcome, (Cancelled IS NOT DISTINCT FROM 1)::INT AS y, * FROM flights
  UNION ALL
  SELECT 'delayed', (greatest(coalesce(DepDelay, 0), coalesce(ArrDelay, 0)) >= 15)::INT, *
  FROM flights WHERE Cancelled IS DISTINCT FROM 1
), f AS (
  SELECT outcome, y, 'year' AS factor, Year::VARCHAR AS v FROM y
  UNION ALL SELECT outcome, y, 'month', Month::VARCHAR FROM y
  UNION ALL SELECT outcome, y, 'day_of_week', DayOfWeek::VARCHAR FROM y
  UNION ALL SELECT outcome, y, 'dep_hour', (CASE WHEN CRSDepTime // 100 = 24 THEN 0 ELSE CRSDepTime // 100 END)::VARCHAR FROM y
  UNION ALL SELECT outcome, y, 'origin', Origin FROM y
  UNION ALL SELECT outcome, y, 'dest', Dest FROM y
), m AS (
  SELECT *, avg(y) OVER (PARTITION BY outcome, factor) AS overall, avg(y) OVER (PARTITION BY outcome, factor, v) AS own FROM f
), s AS (
  SELECT outcome, factor, count(*)::BIGINT AS legs,
         (count(DISTINCT v) + max((v IS NULL)::INT))::BIGINT AS groups,
         sum((y - overall) ^ 2) AS t, sum((y - own) ^ 2) AS w
  FROM m GROUP BY outcome, factor
)
SELECT outcome, factor, legs, groups,
       CASE WHEN t > 0 AND legs > groups THEN 1 - (w / (legs - groups)) / (t / (legs - 1)) END AS explained
FROM s
