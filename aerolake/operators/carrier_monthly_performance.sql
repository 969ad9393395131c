SELECT UniqueCarrier, make_date(Year, Month, 1) AS flight_month,
  count(*)::BIGINT AS flights,
  count(*) FILTER (WHERE Cancelled = 1)::BIGINT AS cancelled,
  count(*) FILTER (WHERE Diverted = 1)::BIGINT AS diverted,
  count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1
                     AND (coalesce(DepDelay, 0) >= 15 OR coalesce(ArrDelay, 0) >= 15))::BIGINT AS delayed,
  (count(*) FILTER (WHERE Cancelled = 1))::DOUBLE / nullif(count(*), 0) AS cancellation_rate,
  (count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1
                     AND (coalesce(DepDelay, 0) >= 15 OR coalesce(ArrDelay, 0) >= 15)))::DOUBLE
    / nullif(count(*) - count(*) FILTER (WHERE Cancelled = 1), 0) AS delay_rate,
  sum(coalesce(DepDelay, 0)) FILTER (WHERE Cancelled IS DISTINCT FROM 1)
    / nullif(count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1), 0) AS avg_dep_delay,
  sum(coalesce(ArrDelay, 0)) FILTER (WHERE Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1)
    / nullif(count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1), 0)
    AS avg_arr_delay
FROM flights GROUP BY ALL
