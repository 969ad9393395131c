"""Validation rules and delay flags on made-up rows, and exact-repeat collapsing."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolake.operators import quality, reports
from aerolake.operators.repeats import distinct_with_copies
from aerolake.schemas import FLIGHT_SCHEMA
from aerolake.sources.tables import read_flights


def _flight(**over):
    row = {f.name: None for f in FLIGHT_SCHEMA.fields}
    row.update(Year=2004, Month=3, DayofMonth=1, DayOfWeek=1, CRSDepTime=900, CRSArrTime=1100,
               DepTime=905.0, ArrTime=1102.0, UniqueCarrier="XY", FlightNum=1, Origin="AAA",
               Dest="BBB", Distance=300, Cancelled=0, Diverted=0)
    row.update(over)
    return tuple(row[f.name] for f in FLIGHT_SCHEMA.fields)


def test_rules(spark):
    rows = [
        _flight(),
        _flight(DepTime=2460.0),
        _flight(DayofMonth=31, Month=4),
        _flight(Cancelled=1, CancellationCode="a", ArrTime=1200.0),
        _flight(Origin="AAA", Dest="AAA", UniqueCarrier=None, Distance=0),
        _flight(Diverted=3, CRSArrTime=0),
    ]
    got = [r["failed_rules"] for r in quality.rule_checks(spark.createDataFrame(rows, FLIGHT_SCHEMA)).collect()]
    assert got == [
        [],
        ["bad_clock"],
        ["bad_date"],
        ["bad_reason", "cancelled_arrival"],
        ["bad_distance", "no_carrier", "same_airport"],
        ["bad_clock", "bad_flag"],
    ]


def test_delay_flag_edges(spark):
    fact_like = spark.createDataFrame(
        [(14.0, 0.0, 0), (15.0, 0.0, 0), (None, None, 0), (-20.0, 30.0, 0), (40.0, 40.0, 1)],
        "depdelay_filled double, arrdelay_filled double, Cancelled bigint",
    )
    for c in ["date", "Origin", "Dest", "UniqueCarrier", "FlightNum", "TailNum"]:
        fact_like = fact_like.withColumn(c, F.lit(None).cast("string"))
    flags = [r["is_delayed"] for r in reports.flight_delay_flags(fact_like).collect()]
    assert flags == [False, True, False, True, False]


def test_copies_sum_to_rows(spark, odd_dir):
    flights = read_flights(spark, odd_dir)
    d = quality.distinct_with_copies(flights)
    assert d.agg(F.sum("copies")).collect()[0][0] == flights.count()
    assert d.count() == flights.distinct().count()


def test_only_repeated_rows_are_moved(spark):
    """Rows that occur once keep their order; zeros of either sign are equal, and a value in another column is not."""
    rows = [_flight(FlightNum=i, DepDelay=-0.0) for i in range(100)]
    rows += [_flight(FlightNum=200, DepDelay=z) for z in (0.0, -0.0)]
    rows += [_flight(FlightNum=300, ArrDelay=5.0), _flight(FlightNum=300, DepDelay=5.0)]
    flights = spark.createDataFrame(rows, FLIGHT_SCHEMA).coalesce(1)
    found = quality.distinct_with_copies(flights).collect()
    assert [r["FlightNum"] for r in found][:100] == list(range(100))
    assert {str(r["DepDelay"]) for r in found} == {"0.0", "5.0", "None"}
    assert sorted((r["FlightNum"], r["copies"]) for r in found)[100:] == [(200, 2), (300, 1), (300, 1)]
    assert sorted(map(str, distinct_with_copies(flights, max_hashes=0).collect())) == sorted(map(str, found))


def test_conflicts_count_repeats_once(spark):
    """Versions are different rows; a repeat adds to the rows only."""
    rows = [_flight(FlightNum=1), _flight(FlightNum=1), _flight(FlightNum=2, ArrDelay=5.0), _flight(FlightNum=2, DepDelay=5.0)]
    rows += [_flight(FlightNum=3), _flight(FlightNum=3), _flight(FlightNum=3, Dest="CCC")]
    found = quality.conflicting_records(spark.createDataFrame(rows, FLIGHT_SCHEMA)).orderBy("FlightNum").collect()
    assert [(r["FlightNum"], r["versions"], r["rows"], r["dests"]) for r in found] == [(2, 2, 2, 1), (3, 2, 3, 2)]
