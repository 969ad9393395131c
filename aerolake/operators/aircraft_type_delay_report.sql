WITH staged AS (
  SELECT *, make_date(Year, Month, DayofMonth) AS Date FROM flights
), fact AS (
  SELECT s.Date AS date, coalesce(s.DepDelay, 0) AS depdelay_filled,
         coalesce(s.ArrDelay, 0) AS arrdelay_filled, s.Cancelled, s.Diverted, s.Origin, s.Dest,
         o.airport AS origin_airport_name, o.lat AS origin_airport_latitude,
         o.long AS origin_airport_longitude, o.city AS origin_airport_city,
         d.city AS dest_airport_city, p.manufacturer AS plane_manufacturer,
         p.engine_type AS plane_engine_type
  FROM staged s
  LEFT JOIN airports o ON s.Origin = o.iata
  LEFT JOIN airports d ON s.Dest = d.iata
  LEFT JOIN carriers c ON s.UniqueCarrier = c.Code
  LEFT JOIN plane_data p ON s.TailNum = p.tailnum
)
SELECT plane_manufacturer, plane_engine_type,
  count(*)::BIGINT AS flights,
  count(*) FILTER (WHERE Cancelled = 1)::BIGINT AS cancelled,
  count(*) FILTER (WHERE Diverted = 1)::BIGINT AS diverted,
  count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1
                     AND (coalesce(depdelay_filled, 0) >= 15 OR coalesce(arrdelay_filled, 0) >= 15))::BIGINT AS delayed,
  (count(*) FILTER (WHERE Cancelled = 1))::DOUBLE / nullif(count(*), 0) AS cancellation_rate,
  (count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1
                     AND (coalesce(depdelay_filled, 0) >= 15 OR coalesce(arrdelay_filled, 0) >= 15)))::DOUBLE
    / nullif(count(*) - count(*) FILTER (WHERE Cancelled = 1), 0) AS delay_rate,
  sum(coalesce(depdelay_filled, 0)) FILTER (WHERE Cancelled IS DISTINCT FROM 1)
    / nullif(count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1), 0) AS avg_dep_delay,
  sum(coalesce(arrdelay_filled, 0)) FILTER (WHERE Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1)
    / nullif(count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1), 0)
    AS avg_arr_delay
FROM fact GROUP BY ALL
