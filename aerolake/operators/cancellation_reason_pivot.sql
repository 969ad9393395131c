SELECT Year,
       count(*) FILTER (WHERE CancellationCode = 'A')::BIGINT AS carrier,
       count(*) FILTER (WHERE CancellationCode = 'B')::BIGINT AS weather,
       count(*) FILTER (WHERE CancellationCode = 'C')::BIGINT AS nas,
       count(*) FILTER (WHERE CancellationCode = 'D')::BIGINT AS security,
       count(*) FILTER (WHERE CancellationCode IS NULL OR CancellationCode NOT IN ('A', 'B', 'C', 'D'))::BIGINT AS unknown,
       count(*)::BIGINT AS total
FROM flights WHERE Cancelled = 1 GROUP BY Year
