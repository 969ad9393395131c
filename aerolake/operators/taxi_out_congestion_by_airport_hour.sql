SELECT Origin,
       (CASE WHEN CRSDepTime // 100 = 24 THEN 0 ELSE CRSDepTime // 100 END)::BIGINT AS dep_hour,
       count(*)::BIGINT AS legs, avg(TaxiOut) AS avg_taxi_out, max(TaxiOut) AS max_taxi_out
FROM flights WHERE TaxiOut IS NOT NULL GROUP BY ALL
