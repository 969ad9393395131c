WITH d AS (
  SELECT Origin, make_date(Year, Month, DayofMonth) AS date, count(*)::BIGINT AS legs, avg(ArrDelay) AS day_avg
  FROM flights
  WHERE Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1 AND ArrDelay IS NOT NULL
    AND Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 10
), s AS (
  SELECT *, avg(day_avg) OVER (PARTITION BY Origin) AS mu, stddev_samp(day_avg) OVER (PARTITION BY Origin) AS sd,
         count(*) OVER (PARTITION BY Origin) AS days
  FROM d
)
SELECT Origin, date, legs, day_avg, (day_avg - mu) / sd AS z FROM s
WHERE days >= 2 AND sd > 0 AND abs((day_avg - mu) / sd) >= 3
