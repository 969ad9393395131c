SELECT * FROM (
  SELECT Year, Origin, count(*)::BIGINT AS departures,
         (rank() OVER (PARTITION BY Year ORDER BY count(*) DESC))::INT AS rank
  FROM flights GROUP BY Year, Origin
) WHERE rank <= 20
