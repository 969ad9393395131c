"""Reading delivered CSV files: bzip2, Latin-1, header binding, widths, lookups."""

from __future__ import annotations

import bz2
import os
import tempfile

import pytest

from aerolake.plans.warehouse import load_lookup_files
from aerolake.schemas import FLIGHT_COLUMNS
from aerolake.sources.delivered_files import land_flight_files, read_flight_files, read_lookup_file, read_lookup_text

HEADER = ",".join(FLIGHT_COLUMNS)


def _row(**over):
    base = {c: "NA" for c in FLIGHT_COLUMNS}
    base.update(Year="2001", Month="2", DayofMonth="3", DayOfWeek="6", CRSDepTime="900",
                DepTime="905", UniqueCarrier="XY", FlightNum="12", Origin="AAA", Dest="BBB",
                Distance="337", Cancelled="0", Diverted="0")
    base.update(over)
    return base


def _write_bz2(folder, name, lines):
    path = os.path.join(folder, name)
    with bz2.open(path, "wb") as fh:
        fh.write(("\n".join(lines) + "\n").encode("latin-1"))
    return path


def std(d, cols=FLIGHT_COLUMNS):
    return ",".join(d[c] for c in cols)


def test_flight_files(spark):
    # Made-up delivered files for the test.
    folder = tempfile.mkdtemp(prefix="delivered-")
    swapped = FLIGHT_COLUMNS.copy()
    swapped[4], swapped[5] = swapped[5], swapped[4]
    a = _write_bz2(folder, "2001_000.csv.bz2", [
        HEADER,
        std(_row(TailNum="NÑ1")),
        std(_row(UniqueCarrier='"X,Y"', Distance="337.0")),
        std(_row(Distance="337.5")),
        std(_row(Year="2000")),
        std(_row()) + ",EXTRA",
        ",".join(list(_row().values())[:20]),
        "",
    ])
    b = _write_bz2(folder, "2001_001.csv.bz2", [",".join(swapped), std(_row(), swapped)])
    rows = read_flight_files(spark, [a, b]).collect()
    ok = [r for r in rows if r["reason"] is None]
    bad = sorted(r["reason"] for r in rows if r["reason"] is not None)
    assert bad == ["bad_value:Distance", "field_count", "field_count", "other_year"]
    assert len(ok) == 3
    tails = {r["TailNum"] for r in ok}
    assert "NÑ1" in tails
    assert {r["UniqueCarrier"] for r in ok} == {"XY", "X,Y"}
    assert all(r["DepTime"] == 905.0 and r["CRSDepTime"] == 900 for r in ok)


def test_lookup_file_keeps_everything(spark):
    # Made-up airport lookup rows for the test.
    folder = tempfile.mkdtemp(prefix="lookup-")
    path = os.path.join(folder, "airports.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('iata,airport,city,state,country,lat,long,extra\n')
        fh.write('AAA,"Big, Field",Townsville,TX,USA,30.5,-97.25,x\n')
        fh.write('AAA,"Big, Field",Townsville,TX,USA,30.5,-97.25,x\n')
        fh.write('BBB,,,,,,,\n')
    df = read_lookup_file(spark, path, "airports")
    rows = df.collect()
    assert len(rows) == 3 and "extra" in df.columns
    assert rows[0]["airport"] == "Big, Field" and rows[0]["lat"] == 30.5


def test_lines_keep_their_numbers_when_files_are_read_in_blocks(spark):
    # Made-up files of several blocks each.
    folder = tempfile.mkdtemp(prefix="delivered-")
    paths = []
    for name in ("2001_000.csv", "2001_001.csv"):
        paths.append(os.path.join(folder, name))
        with open(paths[-1], "w", encoding="latin-1") as fh:
            fh.writelines(f"{name} é {n}\n" for n in range(1, 20_001))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        lines = land_flight_files(spark, paths, f"{folder}/landed").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(lines) == 40_000
    assert all(r["line"] == f"{os.path.basename(r['file_name'])} é {r['line_no']}" for r in lines)


def test_an_empty_file_is_named(spark):
    folder = tempfile.mkdtemp(prefix="delivered-")
    full, empty = (os.path.join(folder, f"{year}_000.csv") for year in (2001, 2002))
    for path, text in ((full, HEADER), (empty, "")):
        with open(path, "w", encoding="latin-1") as fh:
            fh.write(text)
    with pytest.raises(ValueError, match="2002_000"):
        land_flight_files(spark, [full, empty], f"{folder}/landed")


def test_lookup_values_are_missing_or_unchanged(spark):
    # Made-up aircraft rows with every kind of odd text.
    folder = tempfile.mkdtemp(prefix="lookup-")
    path = os.path.join(folder, "plane-data.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("tailnum,engine_type,manufacturer,year\n")
        fh.write('N1,None,"two\nlines, ""quoted"" \\",1991\n')
        fh.write('NA,"None"," é ",1991.0\n"",none,None ,19x\nN4,"",x,\n')
    rows = read_lookup_file(spark, path, "plane_data").collect()
    assert [tuple(r) for r in rows] == [
        ("N1", None, 'two\nlines, "quoted" \\', 1991), (None, None, " é ", 1991), (None, "none", "None ", None), ("N4", None, "x", None),
    ]
    for _ in range(2):
        loaded = load_lookup_files(spark, {"plane_data": path}, f"{folder}/out")["plane_data"]
    assert sorted(map(str, loaded.collect())) == sorted(map(str, rows))
    raw = sorted(map(str, read_lookup_text(spark, f"{folder}/out/raw/plane_data").collect()))
    assert raw == sorted(map(str, read_lookup_text(spark, path).na.fill("").collect()))
