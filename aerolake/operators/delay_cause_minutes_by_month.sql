WITH m AS (
  SELECT make_date(Year, Month, 1) AS flight_month, count(*)::BIGINT AS flights_with_causes,
         sum(CarrierDelay) AS carrier_minutes, sum(WeatherDelay) AS weather_minutes,
         sum(NASDelay) AS nas_minutes, sum(SecurityDelay) AS security_minutes,
         sum(LateAircraftDelay) AS late_aircraft_minutes
  FROM flights
  WHERE CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL OR NASDelay IS NOT NULL
     OR SecurityDelay IS NOT NULL OR LateAircraftDelay IS NOT NULL
  GROUP BY ALL
)
SELECT *, coalesce(carrier_minutes, 0) + coalesce(weather_minutes, 0) + coalesce(nas_minutes, 0)
          + coalesce(security_minutes, 0) + coalesce(late_aircraft_minutes, 0) AS total_minutes
FROM m
