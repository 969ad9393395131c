WITH staged AS (
  SELECT *, make_date(Year, Month, DayofMonth) AS Date,
         CASE Diverted WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'Unknown' END AS diversion_status,
         CASE Cancelled WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'Unknown' END AS cancellation_status,
         CASE CancellationCode WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather' WHEN 'C' THEN 'NAS'
              WHEN 'D' THEN 'Security' ELSE 'Unknown' END AS cancellation_code_description
  FROM flights
), fact AS (
  SELECT s.Date AS date, coalesce(s.DepTime, -1) AS deptime_filled, s.CRSDepTime,
         coalesce(s.ArrTime, -1) AS arrtime_filled, s.CRSArrTime, s.UniqueCarrier,
         c.Description AS carrier_description, s.FlightNum, s.TailNum, p.type AS plane_type,
         p.manufacturer AS plane_manufacturer, p.engine_type AS plane_engine_type,
         p.aircraft_type AS plane_aircraft_type, s.ActualElapsedTime, s.CRSElapsedTime, s.AirTime,
         coalesce(s.ArrDelay, 0) AS arrdelay_filled, coalesce(s.DepDelay, 0) AS depdelay_filled,
         s.Distance, s.Origin, o.airport AS origin_airport_name, o.lat AS origin_airport_latitude,
         o.long AS origin_airport_longitude, o.city AS origin_airport_city, s.Dest,
         d.airport AS dest_airport_name, d.long AS dest_airport_longitude,
         d.lat AS dest_airport_latitude, d.city AS dest_airport_city, s.diversion_status, s.Diverted,
         s.cancellation_status, s.Cancelled, s.cancellation_code_description, s.CarrierDelay,
         s.WeatherDelay, s.NASDelay, s.SecurityDelay, s.LateAircraftDelay
  FROM staged s
  LEFT JOIN airports o ON s.Origin = o.iata
  LEFT JOIN airports d ON s.Dest = d.iata
  LEFT JOIN carriers c ON s.UniqueCarrier = c.Code
  LEFT JOIN plane_data p ON s.TailNum = p.tailnum
)
SELECT * FROM fact
