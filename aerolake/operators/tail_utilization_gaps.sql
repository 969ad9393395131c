WITH d AS (
  SELECT DISTINCT TailNum, make_date(Year, Month, DayofMonth) AS date FROM flights
  WHERE Cancelled IS DISTINCT FROM 1 AND TailNum IS NOT NULL
    AND Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
), g AS (
  SELECT *, date_diff('day', lag(date) OVER (PARTITION BY TailNum ORDER BY date), date) AS gap FROM d
)
SELECT TailNum, count(*)::BIGINT AS flying_days, min(date) AS first_date, max(date) AS last_date,
       max(gap)::BIGINT AS max_gap_days, avg(gap) AS avg_gap_days
FROM g GROUP BY TailNum
