WITH l AS (
  SELECT Origin, Dest, Year, UniqueCarrier, count(*)::BIGINT AS legs FROM flights
  WHERE Cancelled IS DISTINCT FROM 1 GROUP BY ALL
), s AS (
  SELECT *, legs / sum(legs) OVER (PARTITION BY Origin, Dest, Year) AS share FROM l
)
SELECT a.Origin, a.Dest, a.Year, a.UniqueCarrier, a.legs, a.share, b.share AS prior_share,
       a.share - b.share AS change
FROM s a LEFT JOIN s b
  ON a.Origin IS NOT DISTINCT FROM b.Origin AND a.Dest IS NOT DISTINCT FROM b.Dest
 AND b.Year = a.Year - 1 AND a.UniqueCarrier IS NOT DISTINCT FROM b.UniqueCarrier
