SELECT Year, (floor(ArrDelay / 15) * 15)::BIGINT AS bin_start, count(*)::BIGINT AS legs
FROM flights WHERE ArrDelay IS NOT NULL GROUP BY ALL
