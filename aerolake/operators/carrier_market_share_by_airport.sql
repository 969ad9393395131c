WITH c AS (
  SELECT Origin, Year, UniqueCarrier, count(*)::BIGINT AS departures FROM flights GROUP BY ALL
)
SELECT Origin, Year, UniqueCarrier, departures,
       departures / sum(departures) OVER (PARTITION BY Origin, Year) AS share
FROM c
