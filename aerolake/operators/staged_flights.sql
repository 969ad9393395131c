SELECT *, make_date(Year, Month, DayofMonth) AS Date,
       CASE Diverted WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'Unknown' END AS diversion_status,
       CASE Cancelled WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'Unknown' END AS cancellation_status,
       CASE CancellationCode WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather' WHEN 'C' THEN 'NAS'
            WHEN 'D' THEN 'Security' ELSE 'Unknown' END AS cancellation_code_description
FROM flights
