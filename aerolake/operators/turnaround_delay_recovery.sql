WITH d AS (
  SELECT DISTINCT * FROM flights
  WHERE Cancelled IS DISTINCT FROM 1 AND TailNum IS NOT NULL
    AND Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
), legs AS (
  SELECT *, count(*) OVER (PARTITION BY TailNum, Year, Month, DayofMonth, CRSDepTime) AS same_time FROM d
), ok AS (
  SELECT *, max(same_time) OVER (PARTITION BY TailNum, Year, Month, DayofMonth) AS clash FROM legs
), turns AS (
  SELECT Origin, DepDelay, lag(Dest) OVER day AS came_to, lag(ArrDelay) OVER day AS late
  FROM ok WHERE clash = 1
  WINDOW day AS (PARTITION BY TailNum, Year, Month, DayofMonth ORDER BY CRSDepTime NULLS FIRST)
)
SELECT Origin AS airport, count(*)::BIGINT AS late_turns, sum(late) AS inbound_minutes,
       sum(greatest(least(late, DepDelay), 0)) AS carried_minutes,
       1 - sum(greatest(least(late, DepDelay), 0)) / sum(late) AS recovered_share
FROM turns WHERE Origin = came_to AND late > 0 AND DepDelay IS NOT NULL GROUP BY Origin
