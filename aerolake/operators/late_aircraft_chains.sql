WITH d AS (
  SELECT DISTINCT * FROM flights
  WHERE Cancelled IS DISTINCT FROM 1 AND TailNum IS NOT NULL
    AND Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
), legs AS (
  SELECT TailNum, make_date(Year, Month, DayofMonth) AS date, CRSDepTime,
         coalesce(ArrDelay >= 15, false) AS late,
         count(*) OVER (PARTITION BY TailNum, Year, Month, DayofMonth, CRSDepTime) AS same_time
  FROM d
), ok AS (
  SELECT * FROM legs WHERE (TailNum, date) NOT IN (SELECT (TailNum, date) FROM legs WHERE same_time > 1)
), runs AS (
  SELECT *, sum(CASE WHEN late THEN 0 ELSE 1 END) OVER (
           PARTITION BY TailNum, date ORDER BY CRSDepTime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM ok
), lengths AS (
  SELECT TailNum, date, max(n) AS longest_run FROM (
    SELECT TailNum, date, grp, count(*) AS n FROM runs WHERE late GROUP BY ALL
  ) GROUP BY ALL
)
SELECT r.TailNum, r.date, count(*)::BIGINT AS legs, count(*) FILTER (WHERE late)::BIGINT AS late_legs,
       max(l.longest_run)::BIGINT AS longest_run
FROM runs r JOIN lengths l ON r.TailNum = l.TailNum AND r.date = l.date
GROUP BY r.TailNum, r.date HAVING max(l.longest_run) >= 2
