WITH hub AS (
  SELECT Origin AS code FROM flights WHERE Origin IS NOT NULL GROUP BY Origin
  ORDER BY count(*) DESC, Origin LIMIT 1
), f AS (
  SELECT *, make_date(Year, Month, DayofMonth) AS date FROM flights
  WHERE Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
), i AS (
  SELECT date, UniqueCarrier AS c, CRSArrTime // 100 * 60 + CRSArrTime % 100 AS a, coalesce(ArrDelay, 0) AS x
  FROM f WHERE Dest = (SELECT code FROM hub) AND Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1
), o AS (
  SELECT date, UniqueCarrier AS c, CRSDepTime // 100 * 60 + CRSDepTime % 100 AS m
  FROM f WHERE Origin = (SELECT code FROM hub) AND Cancelled IS DISTINCT FROM 1
)
SELECT i.date, coalesce(i.c = o.c, false) AS same_carrier, count(*)::BIGINT AS pairs,
       count(*) FILTER (WHERE i.x > (o.m - i.a) - 30)::BIGINT AS at_risk
FROM i JOIN o ON i.date = o.date AND o.m - i.a BETWEEN 45 AND 180
GROUP BY ALL
