WITH m AS (
  SELECT make_date(Year, Month, 1) AS flight_month,
         (count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1
                            AND (coalesce(DepDelay, 0) >= 15 OR coalesce(ArrDelay, 0) >= 15)))::DOUBLE
           / nullif(count(*) - count(*) FILTER (WHERE Cancelled = 1), 0) AS delay_rate
  FROM flights GROUP BY ALL
)
SELECT a.flight_month, a.delay_rate, b.delay_rate AS prior_delay_rate, a.delay_rate - b.delay_rate AS change
FROM m a LEFT JOIN m b ON b.flight_month = a.flight_month - INTERVAL 12 MONTH
