WITH d AS (
  SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, count(*) AS copies
  FROM flights
  GROUP BY Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime,
    UniqueCarrier, FlightNum, TailNum, ActualElapsedTime, CRSElapsedTime, AirTime, ArrDelay,
    DepDelay, Origin, Dest, Distance, TaxiIn, TaxiOut, Cancelled, CancellationCode, Diverted,
    CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
)
SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, count(*)::BIGINT AS versions,
       sum(copies)::BIGINT AS rows, count(DISTINCT Dest)::BIGINT AS dests
FROM d GROUP BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin
HAVING count(*) >= 2
