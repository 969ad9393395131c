SELECT Origin, Year,
       count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1)::BIGINT AS operated,
       count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1 AND Diverted = 1)::BIGINT AS diverted,
       (count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1 AND Diverted = 1))::DOUBLE
         / nullif(count(*) FILTER (WHERE Cancelled IS DISTINCT FROM 1), 0) AS diversion_rate
FROM flights GROUP BY ALL
