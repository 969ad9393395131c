WITH r AS (
  SELECT *, list_filter([
    CASE WHEN (DepTime IS NOT NULL AND (DepTime < 1 OR DepTime > 2400 OR DepTime % 100 >= 60))
           OR (ArrTime IS NOT NULL AND (ArrTime < 1 OR ArrTime > 2400 OR ArrTime % 100 >= 60))
           OR (CRSDepTime IS NOT NULL AND (CRSDepTime < 1 OR CRSDepTime > 2400 OR CRSDepTime % 100 >= 60))
           OR (CRSArrTime IS NOT NULL AND (CRSArrTime < 1 OR CRSArrTime > 2400 OR CRSArrTime % 100 >= 60))
         THEN 'bad_clock' END,
    CASE WHEN try(make_date(Year, Month, DayofMonth)) IS NULL THEN 'bad_date' END,
    CASE WHEN Distance IS NULL OR Distance <= 0 THEN 'bad_distance' END,
    CASE WHEN coalesce(Cancelled IN (0, 1), false) = false OR coalesce(Diverted IN (0, 1), false) = false
         THEN 'bad_flag' END,
    CASE WHEN CancellationCode IS NOT NULL AND CancellationCode NOT IN ('A', 'B', 'C', 'D') THEN 'bad_reason' END,
    CASE WHEN Cancelled = 1 AND ArrTime IS NOT NULL THEN 'cancelled_arrival' END,
    CASE WHEN UniqueCarrier IS NULL THEN 'no_carrier' END,
    CASE WHEN coalesce(Origin = Dest, false) THEN 'same_airport' END
  ], lambda x: x IS NOT NULL) AS failed_rules
  FROM flights
)
SELECT *, len(failed_rules) = 0 AS valid FROM r
