WITH d AS (
  SELECT Origin, make_date(Year, Month, DayofMonth) AS date, count(*) AS flights,
         count(*) FILTER (WHERE Cancelled = 1) AS cancelled
  FROM flights WHERE Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL GROUP BY ALL
), b AS (
  SELECT *, date - (row_number() OVER (PARTITION BY Origin ORDER BY date))::INT AS run
  FROM d WHERE flights >= 5 AND cancelled / flights >= 0.2
)
SELECT Origin, min(date) AS start_date, max(date) AS end_date, count(*)::BIGINT AS days,
       sum(flights)::BIGINT AS flights, sum(cancelled)::BIGINT AS cancelled
FROM b GROUP BY Origin, run
