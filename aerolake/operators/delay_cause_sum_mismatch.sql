WITH r AS (
  SELECT Year, UniqueCarrier, ArrDelay,
         coalesce(CarrierDelay, 0) + coalesce(WeatherDelay, 0) + coalesce(NASDelay, 0)
           + coalesce(SecurityDelay, 0) + coalesce(LateAircraftDelay, 0) AS cause_sum
  FROM flights
  WHERE CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL OR NASDelay IS NOT NULL
     OR SecurityDelay IS NOT NULL OR LateAircraftDelay IS NOT NULL
)
SELECT Year, UniqueCarrier, count(*)::BIGINT AS rows_with_causes,
       count(*) FILTER (WHERE ArrDelay IS NULL OR ArrDelay <> cause_sum)::BIGINT AS mismatched,
       max(abs(ArrDelay - cause_sum)) FILTER (WHERE ArrDelay <> cause_sum) AS max_abs_gap
FROM r GROUP BY ALL
