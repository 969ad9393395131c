"""Aircraft rotations, late chains, anomalies and top routes against pandas."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from aerolake.operators import sequences
from aerolake.schemas import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from aerolake.sources.tables import read_flights


def _tail_days(flights_pdf: pd.DataFrame):
    df = flights_pdf.drop_duplicates(subset=FLIGHT_COLUMNS)
    df = df[(df["Cancelled"] != 1) & df["TailNum"].notna()]
    df = df[df["Year"].notna() & df["Month"].notna() & df["DayofMonth"].notna()]
    df = df.assign(date=[dt.date(int(y), int(m), int(d)) for y, m, d in zip(df.Year, df.Month, df.DayofMonth)])
    for key, g in df.groupby(["TailNum", "date"]):
        if g["CRSDepTime"].duplicated().any():
            continue
        yield key, g.sort_values("CRSDepTime")


def test_rotation_and_chains(spark, odd_dir):
    flights = read_flights(spark, odd_dir)
    pdf = flights.toPandas()
    want_rot, want_chain = {}, {}
    for key, g in _tail_days(pdf):
        origins, dests = list(g["Origin"]), list(g["Dest"])
        if len(g) >= 2:
            breaks = sum(1 for i in range(1, len(g)) if origins[i] != dests[i - 1])
            want_rot[key] = (len(g), breaks, origins[0], dests[-1])
        late = [(x == x and x is not None and x >= 15) for x in g["ArrDelay"]]
        run = best = 0
        for x in late:
            run = run + 1 if x else 0
            best = max(best, run)
        if best >= 2:
            want_chain[key] = (len(g), sum(late), best)
    got_rot = {(r["TailNum"], r["date"]): (r["legs"], r["breaks"], r["first_origin"], r["last_dest"])
               for r in sequences.tail_rotation(flights).collect()}
    got_chain = {(r["TailNum"], r["date"]): (r["legs"], r["late_legs"], r["longest_run"])
                 for r in sequences.late_chains(flights).collect()}
    assert got_rot == want_rot
    assert got_chain == want_chain


def test_anomalous_days(spark, medium_dir):
    flights = read_flights(spark, medium_dir)
    pdf = sequences.arrived(flights).toPandas()
    pdf = pdf[pdf["DayofMonth"].notna()]
    daily = pdf.groupby(["Origin", "Year", "Month", "DayofMonth"])["ArrDelay"].agg(["count", "mean"])
    daily = daily[daily["count"] >= 10].reset_index()
    want = set()
    for origin, g in daily.groupby("Origin"):
        if len(g) < 2:
            continue
        sd = g["mean"].std(ddof=1)
        if not sd > 0:
            continue
        z = (g["mean"] - g["mean"].mean()) / sd
        for (_, row), zz in zip(g.iterrows(), z):
            if abs(zz) >= 3:
                want.add((origin, dt.date(int(row.Year), int(row.Month), int(row.DayofMonth))))
    got = {(r["Origin"], r["date"]) for r in sequences.anomalous_days(flights).collect()}
    assert got == want


def test_top_routes_keep_ties(spark, medium_dir):
    flights = read_flights(spark, medium_dir)
    got = sequences.top_delayed_routes(flights, k=3, min_legs=2).collect()
    by_month = {}
    for r in got:
        by_month.setdefault(r["flight_month"], []).append(r)
    assert by_month
    for rows in by_month.values():
        assert min(r["rank"] for r in rows) == 1
        assert all(r["legs"] >= 2 and r["rank"] <= 3 for r in rows)
        for r in rows:
            assert r["rank"] == 1 + sum(1 for o in rows if o["avg_arr_delay"] > r["avg_arr_delay"])


def _legs(spark, legs):
    """Flights of one day from (tail, scheduled departure, origin, destination, departure delay, arrival delay)."""
    names = ["TailNum", "CRSDepTime", "Origin", "Dest", "DepDelay", "ArrDelay"]
    day = {"Year": 2004, "Month": 3, "DayofMonth": 1, "Cancelled": 0}
    rows = [tuple({**day, **dict(zip(names, leg))}.get(f.name) for f in FLIGHT_SCHEMA.fields) for leg in legs]
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


# N1 has a repeated leg; N2 has two different legs at one departure time.
LEGS = [
    ("N1", 800, "AAA", "BBB", 0.0, 20.0), ("N1", 800, "AAA", "BBB", 0.0, 20.0), ("N1", 1000, "BBB", "CCC", 15.0, 30.0),
    ("N2", 800, "AAA", "BBB", None, 20.0), ("N2", 800, "AAA", "BBB", 20.0, None), ("N2", 1000, "BBB", "CCC", 15.0, 30.0),
]


def test_rotation_takes_a_repeated_leg_once(spark):
    found = sequences.tail_rotation(_legs(spark, LEGS)).drop("date").collect()
    assert list(map(tuple, found)) == [("N1", 2, 0, "AAA", "CCC")]


def test_late_chain_takes_a_repeated_leg_once(spark):
    found = sequences.late_chains(_legs(spark, LEGS)).drop("date").collect()
    assert list(map(tuple, found)) == [("N1", 2, 2, 2)]


def test_turnaround_takes_a_repeated_leg_once(spark):
    found = sequences.turnaround_recovery(_legs(spark, LEGS)).collect()
    assert list(map(tuple, found)) == [("BBB", 1, 20.0, 15.0, 0.25)]


def test_legs_of_an_aircraft_day_are_sorted_once(spark, small_dir):
    """Each sort holds all rows of its task, on top of those of the sorts before it."""
    chains = sequences.late_chains(read_flights(spark, small_dir))
    plan = chains._jdf.queryExecution().executedPlan().toString()
    assert sum("Sort [TailNum" in line for line in plan.splitlines()) == 1
