WITH RECURSIVE r AS (
  SELECT Origin AS a, Dest AS b FROM flights
  WHERE Cancelled IS DISTINCT FROM 1 AND Origin IS NOT NULL AND Dest IS NOT NULL
), e AS (
  SELECT a AS src, b AS dst FROM r WHERE a <> b UNION SELECT b, a FROM r WHERE a <> b
), nodes AS (SELECT a AS node FROM r UNION SELECT b FROM r),
walk(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.dst, w.label FROM walk w JOIN e ON e.src = w.node
), comp AS (SELECT node, min(label) AS component_id FROM walk GROUP BY node)
SELECT node AS airport, component_id,
       (count(*) OVER (PARTITION BY component_id))::BIGINT AS component_size
FROM comp
