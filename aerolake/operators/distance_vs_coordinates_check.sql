WITH a AS (
  SELECT iata, any_value(lat) AS lat, any_value(long) AS lon FROM airports GROUP BY iata
  HAVING count(*) = 1 AND any_value(lat) IS NOT NULL AND any_value(long) IS NOT NULL
), r AS (
  SELECT DISTINCT Origin, Dest, Distance FROM flights WHERE Distance IS NOT NULL
), g AS (
  SELECT r.Origin, r.Dest, r.Distance,
         2 * 3958.8 * asin(sqrt(pow(sin(radians(d.lat - o.lat) / 2), 2)
           + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2))) AS gc_miles
  FROM r JOIN a o ON r.Origin = o.iata JOIN a d ON r.Dest = d.iata
)
SELECT *, CASE WHEN gc_miles <> 0 THEN abs(Distance - gc_miles) / gc_miles END AS rel_error,
       CASE WHEN gc_miles <> 0 THEN abs(Distance - gc_miles) / gc_miles END > 0.1 AS suspect
FROM g
