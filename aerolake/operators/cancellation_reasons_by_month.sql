WITH c AS (
  SELECT make_date(Year, Month, 1) AS flight_month,
         CASE CancellationCode WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
              WHEN 'C' THEN 'NAS' WHEN 'D' THEN 'Security' ELSE 'Unknown' END AS reason,
         count(*)::BIGINT AS cancellations
  FROM flights WHERE Cancelled = 1 GROUP BY ALL
)
SELECT flight_month, reason, cancellations,
       cancellations / sum(cancellations) OVER (PARTITION BY flight_month) AS share
FROM c
