WITH d AS (
  SELECT file_name, delivered_at,
         lag(delivered_at) OVER (PARTITION BY file_name ORDER BY delivered_at) AS previous_delivered_at
  FROM (SELECT DISTINCT file_name, delivered_at FROM landed_lines)
), c AS (
  SELECT file_name, delivered_at, line, count(*) AS n FROM landed_lines WHERE line_no > 1 GROUP BY ALL
), pairs AS (SELECT * FROM d WHERE previous_delivered_at IS NOT NULL),
lines AS (
  SELECT p.file_name, p.delivered_at, p.previous_delivered_at, k.line FROM pairs p
  JOIN (SELECT DISTINCT file_name, delivered_at, line FROM c) k
    ON k.file_name = p.file_name AND k.delivered_at IN (p.delivered_at, p.previous_delivered_at)
  GROUP BY ALL
)
SELECT l.file_name, l.delivered_at, l.previous_delivered_at,
       sum(greatest(coalesce(a.n, 0) - coalesce(b.n, 0), 0))::BIGINT AS added,
       sum(greatest(coalesce(b.n, 0) - coalesce(a.n, 0), 0))::BIGINT AS removed
FROM lines l
LEFT JOIN c a ON a.file_name = l.file_name AND a.delivered_at = l.delivered_at AND a.line = l.line
LEFT JOIN c b ON b.file_name = l.file_name AND b.delivered_at = l.previous_delivered_at AND b.line = l.line
GROUP BY ALL
