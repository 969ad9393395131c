WITH c AS (
  SELECT UniqueCarrier,
         sum(coalesce(CarrierDelay, 0) + coalesce(WeatherDelay, 0) + coalesce(NASDelay, 0)
             + coalesce(SecurityDelay, 0) + coalesce(LateAircraftDelay, 0)) AS total_minutes,
         sum(CarrierDelay) AS c, sum(WeatherDelay) AS w, sum(NASDelay) AS n,
         sum(SecurityDelay) AS s, sum(LateAircraftDelay) AS l
  FROM flights
  WHERE CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL OR NASDelay IS NOT NULL
     OR SecurityDelay IS NOT NULL OR LateAircraftDelay IS NOT NULL
  GROUP BY ALL
)
SELECT UniqueCarrier, total_minutes,
       c / nullif(total_minutes, 0) AS carrier_share, w / nullif(total_minutes, 0) AS weather_share,
       n / nullif(total_minutes, 0) AS nas_share, s / nullif(total_minutes, 0) AS security_share,
       l / nullif(total_minutes, 0) AS late_aircraft_share
FROM c
