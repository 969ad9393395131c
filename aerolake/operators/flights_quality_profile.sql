WITH u AS (
  UNPIVOT (
    SELECT Year AS y, count(*) AS rows,
      count(*) FILTER (WHERE Year IS NULL) AS "Year", count(*) FILTER (WHERE Month IS NULL) AS "Month",
      count(*) FILTER (WHERE DayofMonth IS NULL) AS "DayofMonth", count(*) FILTER (WHERE DayOfWeek IS NULL) AS "DayOfWeek",
      count(*) FILTER (WHERE DepTime IS NULL) AS "DepTime", count(*) FILTER (WHERE CRSDepTime IS NULL) AS "CRSDepTime",
      count(*) FILTER (WHERE ArrTime IS NULL) AS "ArrTime", count(*) FILTER (WHERE CRSArrTime IS NULL) AS "CRSArrTime",
      count(*) FILTER (WHERE UniqueCarrier IS NULL) AS "UniqueCarrier", count(*) FILTER (WHERE FlightNum IS NULL) AS "FlightNum",
      count(*) FILTER (WHERE TailNum IS NULL) AS "TailNum", count(*) FILTER (WHERE ActualElapsedTime IS NULL) AS "ActualElapsedTime",
      count(*) FILTER (WHERE CRSElapsedTime IS NULL) AS "CRSElapsedTime", count(*) FILTER (WHERE AirTime IS NULL) AS "AirTime",
      count(*) FILTER (WHERE ArrDelay IS NULL) AS "ArrDelay", count(*) FILTER (WHERE DepDelay IS NULL) AS "DepDelay",
      count(*) FILTER (WHERE Origin IS NULL) AS "Origin", count(*) FILTER (WHERE Dest IS NULL) AS "Dest",
      count(*) FILTER (WHERE Distance IS NULL) AS "Distance", count(*) FILTER (WHERE TaxiIn IS NULL) AS "TaxiIn",
      count(*) FILTER (WHERE TaxiOut IS NULL) AS "TaxiOut", count(*) FILTER (WHERE Cancelled IS NULL) AS "Cancelled",
      count(*) FILTER (WHERE CancellationCode IS NULL) AS "CancellationCode", count(*) FILTER (WHERE Diverted IS NULL) AS "Diverted",
      count(*) FILTER (WHERE CarrierDelay IS NULL) AS "CarrierDelay", count(*) FILTER (WHERE WeatherDelay IS NULL) AS "WeatherDelay",
      count(*) FILTER (WHERE NASDelay IS NULL) AS "NASDelay", count(*) FILTER (WHERE SecurityDelay IS NULL) AS "SecurityDelay",
      count(*) FILTER (WHERE LateAircraftDelay IS NULL) AS "LateAircraftDelay"
    FROM flights GROUP BY Year
  ) ON COLUMNS(* EXCLUDE (y, rows)) INTO NAME column_name VALUE nulls
)
SELECT y AS Year, column_name, rows::BIGINT AS rows, nulls::BIGINT AS nulls, nulls / rows AS null_share FROM u
