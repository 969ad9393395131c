WITH d AS (
  SELECT DISTINCT * FROM flights
  WHERE Cancelled IS DISTINCT FROM 1 AND TailNum IS NOT NULL
    AND Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
), legs AS (
  SELECT TailNum, make_date(Year, Month, DayofMonth) AS date, CRSDepTime, Origin, Dest,
         count(*) OVER (PARTITION BY TailNum, Year, Month, DayofMonth, CRSDepTime) AS same_time
  FROM d
), ok AS (
  SELECT * FROM legs WHERE (TailNum, date) NOT IN (SELECT (TailNum, date) FROM legs WHERE same_time > 1)
), marked AS (
  SELECT *, lag(Dest) OVER (PARTITION BY TailNum, date ORDER BY CRSDepTime) AS prev_dest FROM ok
)
SELECT TailNum, date, count(*)::BIGINT AS legs,
       count(*) FILTER (WHERE prev_dest IS NOT NULL AND prev_dest IS DISTINCT FROM Origin)::BIGINT AS breaks,
       arg_min(Origin, CRSDepTime) AS first_origin, arg_max(Dest, CRSDepTime) AS last_dest
FROM marked GROUP BY TailNum, date HAVING count(*) >= 2
