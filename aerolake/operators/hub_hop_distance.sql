WITH RECURSIVE e AS (
  SELECT DISTINCT Origin AS src, Dest AS dst FROM flights
  WHERE Cancelled IS DISTINCT FROM 1 AND Origin IS NOT NULL AND Dest IS NOT NULL
), hub AS (
  SELECT Origin FROM flights WHERE Origin IS NOT NULL GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1
), bfs(node, hops) AS (
  SELECT Origin, 0 FROM hub
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN e ON e.src = b.node
  WHERE b.hops < (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e))
)
SELECT node AS airport, min(hops)::BIGINT AS hops,
       (SELECT count(*) FROM e WHERE e.src = node)::BIGINT AS routes_from
FROM bfs GROUP BY node
