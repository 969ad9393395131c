"""Common clock of the airports and flights under way, against plain loops over the rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import duckdb
import pytest

from aerolake.plans import analysis_jobs


def _half_day(x):
    while x > 720:
        x -= 1440
    while x <= -720:
        x += 1440
    return x


def _clock(hhmm):
    return hhmm // 100 * 60 + hhmm % 100


def _offsets(tables):
    path = f"{tables}/flights.parquet"
    hub = duckdb.sql(f"SELECT Origin FROM '{path}' WHERE Origin IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1").fetchall()[0][0]
    rows = duckdb.sql(
        f"SELECT Origin, Dest, CRSDepTime, CRSArrTime, CRSElapsedTime FROM '{path}' "
        "WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL AND CRSElapsedTime IS NOT NULL"
    ).fetchall()
    found, hops = {hub: (0, 0.0)}, 0
    while True:
        votes = {}
        for origin, dest, dep, arr, elapsed in rows:
            shift = _clock(arr) - _clock(dep) - elapsed
            for old, new, ahead in ((origin, dest, shift), (dest, origin, -_half_day(shift))):
                if new not in found and old in found and found[old][0] == hops:
                    votes.setdefault(new, Counter())[_half_day(found[old][1] + ahead)] += 1
        if not votes:
            return found
        hops += 1
        found |= {a: (hops, min(c, key=lambda v: (-c[v], v))) for a, c in votes.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_offsets_and_flights_under_way(spark, request, folder):
    tables = request.getfixturevalue(folder)
    offsets = _offsets(tables)
    got = {r.airport: (r.hops, r.offset_minutes) for r in analysis_jobs.airport_clock_offsets(spark, tables).collect()}
    assert got == offsets

    rows = duckdb.sql(
        f"SELECT Year, Month, DayofMonth, CRSDepTime, DepDelay, ActualElapsedTime, Origin FROM (SELECT DISTINCT * FROM '{tables}/flights.parquet') "
        "WHERE Cancelled IS DISTINCT FROM 1 AND Year + Month + DayofMonth + CRSDepTime + DepDelay + ActualElapsedTime IS NOT NULL"
    ).fetchall()
    under_way = Counter()
    for year, month, day, clock, delay, elapsed, origin in rows:
        if origin in offsets:
            start = _clock(clock) + delay - offsets[origin][1]
            at = math.ceil(start / 60)
            while at * 60 < start + elapsed:
                under_way[date(year, month, day) + timedelta(days=at // 24), at % 24] += 1
                at += 1
    got = {(r.date, r.hour): r.flights for r in analysis_jobs.airborne_flights_by_hour(spark, tables).collect()}
    assert got == dict(under_way)
