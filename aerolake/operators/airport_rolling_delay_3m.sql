WITH m AS (
  SELECT Origin, make_date(Year, Month, 1) AS flight_month, Year * 12 + Month AS idx,
         count(*) AS n, sum(ArrDelay) AS s
  FROM flights
  WHERE Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1 AND ArrDelay IS NOT NULL
  GROUP BY ALL
)
SELECT a.Origin, a.flight_month, sum(b.n)::BIGINT AS legs_3m, sum(b.s) / sum(b.n) AS avg_arr_delay_3m
FROM m a JOIN m b ON a.Origin = b.Origin AND b.idx BETWEEN a.idx - 2 AND a.idx
GROUP BY a.Origin, a.flight_month
