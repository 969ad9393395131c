WITH r AS (
  SELECT make_date(Year, Month, 1) AS flight_month, Origin, Dest, count(*)::BIGINT AS legs,
         avg(ArrDelay) AS avg_arr_delay
  FROM flights
  WHERE Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1 AND ArrDelay IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 20
)
SELECT * FROM (
  SELECT *, (rank() OVER (PARTITION BY flight_month ORDER BY avg_arr_delay DESC))::INT AS rank FROM r
) WHERE rank <= 10
