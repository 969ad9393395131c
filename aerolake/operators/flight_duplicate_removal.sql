SELECT *, count(*)::BIGINT AS copies FROM flights GROUP BY ALL
