WITH days AS (
    SELECT UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime, CRSArrTime,
           make_date(Year, Month, DayofMonth) AS day, bool_and(coalesce(Cancelled = 1, false)) AS cancelled
    FROM flights
    WHERE UniqueCarrier IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
    GROUP BY ALL
), breaks AS (
    SELECT *, isodow(day) AS weekday,
           coalesce(day - lag(day) OVER service <> 7, true)::int AS begins
    FROM days
    WINDOW service AS (PARTITION BY UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime, CRSArrTime, isodow(day) ORDER BY day)
), periods AS (
    SELECT *, sum(begins) OVER (
        PARTITION BY UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime, CRSArrTime, weekday ORDER BY day
    ) AS period
    FROM breaks
)
SELECT UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime, CRSArrTime, weekday::int AS weekday,
       min(day) AS valid_from, max(day) AS valid_to, count(*) AS days_scheduled,
       count(*) FILTER (WHERE cancelled) AS days_cancelled
FROM periods
GROUP BY UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime, CRSArrTime, weekday, period
