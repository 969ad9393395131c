"""One load into raw zone, lake and quarantine.  The delivered lines of small tests are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from aerolake.plans.landed_release import load_release
from aerolake.plans.workspace import new_run_dir
from aerolake.schemas import FLIGHT_COLUMNS

HEADER = ",".join(FLIGHT_COLUMNS)


def made_lines(spark, files):
    rows = [(f"landing/flights/{name[:4]}/{name}.csv.bz2", n, line) for name, lines in files.items() for n, line in lines]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return lines.withColumn("delivered_at", F.lit("2020-01-01").cast("timestamp"))


def flight(year, distance="337"):
    fields = {"Year": year, "Distance": distance}
    return ",".join(fields.get(c, "NA") for c in FLIGHT_COLUMNS)


def test_rejects_keep_their_line_and_a_header_alone_gives_zeros(spark):
    files = {
        "2001_0": [(1, HEADER), (2, flight("2001")), (3, flight("2001", "far")), (4, "2001,short"), (5, " \t "), (6, flight("2000"))],
        "2002_0": [(1, HEADER)],
    }
    run = new_run_dir(spark, "release_test")
    account = {r["file_year"]: tuple(r)[3:] for r in load_release(made_lines(spark, files), run).collect()}
    assert account == {2001: (4, 3, 1, 3), 2002: (0, 0, 0, 0)}
    rejected = {r["line_no"]: (r["line"], r["reason"]) for r in spark.read.parquet(f"{run}/quarantine").collect()}
    assert rejected == {
        3: (flight("2001", "far"), "bad_value:Distance"), 4: ("2001,short", "field_count"), 6: (flight("2000"), "other_year"),
    }


def test_an_incomplete_header_stops_the_load_before_it_writes(spark):
    run = new_run_dir(spark, "release_test")
    for bad in ([(2, flight("2001"))], [(1, HEADER.replace("Distance", "Miles"))]):
        with pytest.raises(ValueError, match="2001_7"):
            load_release(made_lines(spark, {"2001_7": bad, "2001_8": [(1, HEADER)]}), run)
    assert not os.path.exists(run)


def test_files_follow_the_size_of_the_data(spark):
    lines = made_lines(spark, {f"{year}_0": [(1, HEADER)] + [(n, flight(str(year))) for n in range(2, 60)] for year in (2001, 2002, 2003)})
    run = new_run_dir(spark, "release_test")
    load_release(lines.repartition(24), run)
    for year in (2001, 2002, 2003):
        assert len([f for f in os.listdir(f"{run}/lake/Year={year}") if f.endswith(".parquet")]) == 1
