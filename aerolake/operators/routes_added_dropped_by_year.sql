WITH s AS (SELECT DISTINCT Year, Origin, Dest FROM flights WHERE Cancelled IS DISTINCT FROM 1),
b AS (SELECT min(Year) + 1 AS lo, max(Year) AS hi FROM flights)
SELECT Year, Origin, Dest, 'added' AS change FROM s, b
WHERE Year BETWEEN lo AND hi AND (Year - 1, Origin, Dest) NOT IN (SELECT (Year, Origin, Dest) FROM s)
UNION ALL
SELECT Year + 1, Origin, Dest, 'dropped' FROM s, b
WHERE Year + 1 BETWEEN lo AND hi AND (Year + 1, Origin, Dest) NOT IN (SELECT (Year, Origin, Dest) FROM s)
