"""Data-quality checks over flights and lookups.

Each check is a grouped aggregation or a join against small per-key
summaries, so a hot key or a heavily repeated row collapses in the map-side
partial aggregation before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import safe_flight_date, valid_date
from aerolake.operators.joins import fits_broadcast
from aerolake.operators.repeats import distinct_with_copies
from aerolake.schemas import CAUSE_COLUMNS, FLIGHT_COLUMNS, LOOKUP_KEYS

# Mean Earth radius in miles, for great-circle distances.
EARTH_RADIUS_MILES = 3958.8

# Names of the validation rules, in alphabetical order.
VALIDATION_RULES = [
    "bad_clock",
    "bad_date",
    "bad_distance",
    "bad_flag",
    "bad_reason",
    "cancelled_arrival",
    "no_carrier",
    "same_airport",
]

FLIGHT_IDENTITY = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin"]


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def conflicting_records(flights: DataFrame) -> DataFrame:
    """Flight identities recorded with two or more distinct rows."""
    distinct = distinct_with_copies(flights)
    return (
        distinct.groupBy(*FLIGHT_IDENTITY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("copies").cast("bigint").alias("rows"),
            F.count_distinct("Dest").alias("dests"),
        )
        .where(F.col("versions") >= 2)
    )


def null_profile(flights: DataFrame) -> DataFrame:
    """Per Year and column: rows, NULL values and their share."""
    counts = flights.groupBy("Year").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in FLIGHT_COLUMNS],
    )
    long = counts.unpivot(
        ["Year", "rows"], [f"n_{c}" for c in FLIGHT_COLUMNS], "column_name", "nulls"
    )
    return long.select(
        "Year",
        F.substring("column_name", 3, 100).alias("column_name"),
        "rows",
        F.col("nulls").cast("bigint").alias("nulls"),
        (F.col("nulls") / F.col("rows")).alias("null_share"),
    )


def _bad_clock(c: str) -> Column:
    v = F.col(c)
    return v.isNotNull() & ((v < 1) | (v > 2400) | (F.pmod(v, F.lit(100)) >= 60))


def rule_checks(flights: DataFrame) -> DataFrame:
    """Every flight row with the names of the rules it breaks and a valid flag."""
    rules = {
        "bad_clock": reduce(
            lambda a, b: a | b, [_bad_clock(c) for c in ["DepTime", "ArrTime", "CRSDepTime", "CRSArrTime"]]
        ),
        "bad_date": ~valid_date(),
        "bad_distance": F.col("Distance").isNull() | (F.col("Distance") <= 0),
        "bad_flag": ~F.coalesce(F.col("Cancelled").isin(0, 1), F.lit(False))
        | ~F.coalesce(F.col("Diverted").isin(0, 1), F.lit(False)),
        "bad_reason": F.col("CancellationCode").isNotNull()
        & ~F.col("CancellationCode").isin("A", "B", "C", "D"),
        "cancelled_arrival": (F.col("Cancelled") == 1) & F.col("ArrTime").isNotNull(),
        "no_carrier": F.col("UniqueCarrier").isNull(),
        "same_airport": F.coalesce(F.col("Origin") == F.col("Dest"), F.lit(False)),
    }
    failed = F.filter(
        F.array(*[F.when(F.coalesce(rules[r], F.lit(False)), F.lit(r)) for r in VALIDATION_RULES]),
        lambda x: x.isNotNull(),
    )
    checked = flights.select(*FLIGHT_COLUMNS, failed.alias("failed_rules"))
    return checked.withColumn("valid", F.size("failed_rules") == 0)


def orphan_codes(flights: DataFrame, airports: DataFrame, carriers: DataFrame, planes: DataFrame) -> DataFrame:
    """Codes used by flights with no row in their lookup, with their flight counts."""
    checks = [
        ("origin", "Origin", airports, "iata"),
        ("dest", "Dest", airports, "iata"),
        ("carrier", "UniqueCarrier", carriers, "Code"),
        ("tail", "TailNum", planes, "tailnum"),
    ]
    parts = []
    for kind, col, lookup, key in checks:
        used = flights.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("code")).agg(
            F.count(F.lit(1)).alias("flights")
        )
        keys = lookup.select(F.col(key).alias("code")).where(F.col("code").isNotNull()).distinct()
        missing = used.join(_small(keys), "code", "left_anti")
        parts.append(missing.select(F.lit(kind).alias("kind"), "code", "flights"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_lookup_keys(lookups: dict[str, DataFrame]) -> DataFrame:
    """Lookup keys present in two or more rows, with their count of distinct rows."""
    parts = []
    for name, df in lookups.items():
        key = LOOKUP_KEYS[name]
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_key = (
            whole.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2)
        )
        parts.append(per_key.select(F.lit(name).alias("table_name"), "key_value", "rows", "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


def route_distance_conflicts(flights: DataFrame) -> DataFrame:
    return (
        flights.where(F.col("Distance").isNotNull())
        .groupBy("Origin", "Dest")
        .agg(
            F.count_distinct("Distance").alias("distances"),
            F.min("Distance").alias("min_distance"),
            F.max("Distance").alias("max_distance"),
            F.count(F.lit(1)).alias("legs"),
        )
        .where(F.col("distances") >= 2)
    )


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(h))


def distance_vs_coordinates(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Recorded route distances against the great-circle distance of the airports."""
    single = (
        airports.groupBy("iata")
        .agg(F.count(F.lit(1)).alias("n"), F.first("lat").alias("lat"), F.first("long").alias("lon"))
        .where((F.col("n") == 1) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("iata", "lat", "lon")
    )
    o = _small(single.select(F.col("iata").alias("Origin"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1")))
    d = _small(single.select(F.col("iata").alias("Dest"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2")))
    routes = flights.where(F.col("Distance").isNotNull()).select("Origin", "Dest", "Distance").distinct()
    joined = routes.join(o, "Origin").join(d, "Dest")
    gc = great_circle_miles(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    with_gc = joined.select("Origin", "Dest", "Distance", gc.alias("gc_miles"))
    rel = F.when(F.col("gc_miles") != 0, F.abs(F.col("Distance") - F.col("gc_miles")) / F.col("gc_miles"))
    return with_gc.select(
        "Origin", "Dest", "Distance", "gc_miles", rel.alias("rel_error"), (rel > 0.1).alias("suspect")
    )


def parse_issue_date(c: Column) -> Column:
    """A registry issue date written MM/DD/YYYY; NULL when unreadable."""
    return F.try_to_timestamp(c, F.lit("M/d/yyyy")).cast("date")


def flights_before_registration(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Aircraft flown before the issue date of one of their registry rows."""
    registry = (
        planes.select(F.col("tailnum").alias("TailNum"), parse_issue_date(F.col("issue_date")).alias("issue_date"))
        .where(F.col("TailNum").isNotNull() & F.col("issue_date").isNotNull())
        .distinct()
    )
    # Flights per aircraft-day first: the join then sees at most one row per
    # tail and day, however many legs a junk tail number carries.
    daily = (
        flights.where(F.col("TailNum").isNotNull())
        .select("TailNum", safe_flight_date().alias("date"))
        .where(F.col("date").isNotNull())
        .groupBy("TailNum", "date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = daily.join(_small(registry), "TailNum")
    return (
        joined.where(F.col("date") < F.col("issue_date"))
        .groupBy("TailNum", "issue_date")
        .agg(
            F.sum("n").cast("bigint").alias("early_flights"),
            F.min("date").alias("first_flight"),
            F.max("date").alias("last_flight"),
        )
    )


def cause_sum_mismatch(flights: DataFrame) -> DataFrame:
    """Rows whose five cause minutes do not add up to the arrival delay."""
    any_cause = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in CAUSE_COLUMNS])
    cause_sum = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in CAUSE_COLUMNS])
    rows = flights.where(any_cause).select(
        "Year", "UniqueCarrier", F.col("ArrDelay"), cause_sum.alias("cause_sum")
    )
    mismatch = F.col("ArrDelay").isNull() | (F.col("ArrDelay") != F.col("cause_sum"))
    gap = F.when(mismatch & F.col("ArrDelay").isNotNull(), F.abs(F.col("ArrDelay") - F.col("cause_sum")))
    return rows.groupBy("Year", "UniqueCarrier").agg(
        F.count(F.lit(1)).alias("rows_with_causes"),
        F.count_if(mismatch).alias("mismatched"),
        F.max(gap).alias("max_abs_gap"),
    )


def manufacturer_variants(planes: DataFrame) -> DataFrame:
    """Manufacturer names spelled several ways (case or outer spaces only)."""
    raw = F.col("manufacturer")
    normalized = F.upper(F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""))
    return (
        planes.where(raw.isNotNull())
        .groupBy(normalized.alias("normalized"))
        .agg(F.count_distinct(raw).alias("spellings"), F.count(F.lit(1)).alias("planes"))
        .where(F.col("spellings") >= 2)
    )
