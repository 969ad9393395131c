WITH reg AS (
  SELECT DISTINCT tailnum, try_strptime(issue_date, '%m/%d/%Y')::DATE AS issue_date FROM plane_data
  WHERE tailnum IS NOT NULL
), f AS (
  SELECT TailNum, try(make_date(Year, Month, DayofMonth)) AS date FROM flights WHERE TailNum IS NOT NULL
)
SELECT f.TailNum, r.issue_date, count(*)::BIGINT AS early_flights, min(f.date) AS first_flight,
       max(f.date) AS last_flight
FROM f JOIN reg r ON f.TailNum = r.tailnum
WHERE r.issue_date IS NOT NULL AND f.date IS NOT NULL AND f.date < r.issue_date
GROUP BY ALL
