SELECT Origin, Dest, count(DISTINCT Distance)::BIGINT AS distances, min(Distance) AS min_distance,
       max(Distance) AS max_distance, count(*)::BIGINT AS legs
FROM flights WHERE Distance IS NOT NULL GROUP BY ALL HAVING count(DISTINCT Distance) >= 2
