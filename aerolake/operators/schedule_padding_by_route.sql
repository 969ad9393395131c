SELECT Origin, Dest, Year, count(*)::BIGINT AS legs, avg(CRSElapsedTime) AS avg_scheduled_minutes,
       avg(ActualElapsedTime) AS avg_actual_minutes,
       avg(CRSElapsedTime - ActualElapsedTime) AS avg_padding_minutes,
       (count(*) FILTER (WHERE ArrDelay < 0))::DOUBLE / count(*) AS early_share
FROM flights
WHERE Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1
  AND CRSElapsedTime IS NOT NULL AND ActualElapsedTime IS NOT NULL
GROUP BY ALL
