"""Rankings, rolling windows and runs over time.

Window functions here always run over pre-aggregated rows whose count per
window partition is bounded by the calendar or the clock (months per airport,
days per airport, distinct departure times per aircraft-day), never by the
number of flights, so a hot airport or a junk tail number cannot overload one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import (
    clock_minutes,
    fill_delay,
    is_delayed,
    month_start,
    not_cancelled,
    safe_flight_date,
)
from aerolake.operators.repeats import distinct_with_copies


def arrived(flights: DataFrame) -> DataFrame:
    """Flights that operated and arrived at their destination with a recorded delay."""
    return flights.where(
        not_cancelled()
        & ~F.coalesce(F.col("Diverted") == 1, F.lit(False))
        & F.col("ArrDelay").isNotNull()
    )


def _month_index(month: str = "flight_month"):
    return F.year(month) * 12 + F.month(month)


def top_delayed_routes(flights: DataFrame, k: int = 10, min_legs: int = 20) -> DataFrame:
    """Per month, routes with the worst mean arrival delay (ties at rank k kept)."""
    routes = (
        arrived(flights)
        .groupBy(month_start().alias("flight_month"), "Origin", "Dest")
        .agg(F.count(F.lit(1)).alias("legs"), F.avg("ArrDelay").alias("avg_arr_delay"))
        .where(F.col("legs") >= min_legs)
    )
    rank = F.rank().over(Window.partitionBy("flight_month").orderBy(F.desc("avg_arr_delay")))
    return routes.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def busiest_airports(flights: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` origin airports of each year by departures; ties share a rank."""
    counts = flights.groupBy("Year", "Origin").agg(F.count(F.lit(1)).alias("departures"))
    rank = F.rank().over(Window.partitionBy("Year").orderBy(F.desc("departures")))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)


def rolling_arrival_delay(flights: DataFrame, months: int = 3) -> DataFrame:
    """Per airport and month, mean arrival delay over that month and the previous ones."""
    monthly = (
        arrived(flights)
        .groupBy("Origin", month_start().alias("flight_month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("ArrDelay").alias("s"))
    )
    w = (
        Window.partitionBy("Origin")
        .orderBy(_month_index())
        .rangeBetween(-(months - 1), 0)
    )
    return monthly.select(
        "Origin",
        "flight_month",
        F.sum("n").over(w).alias("legs_3m"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("avg_arr_delay_3m"),
    )


def delay_rate_year_over_year(flights: DataFrame) -> DataFrame:
    """Each month's delay rate next to the same month a year earlier."""
    monthly = flights.groupBy(month_start().alias("flight_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("Cancelled") == 1).alias("c"),
        F.count_if(is_delayed("DepDelay", "ArrDelay")).alias("d"),
    )
    rate = monthly.select(
        "flight_month",
        F.try_divide(F.col("d"), F.col("n") - F.col("c")).cast("double").alias("delay_rate"),
    )
    prior = rate.select(
        F.add_months("flight_month", 12).alias("flight_month"),
        F.col("delay_rate").alias("prior_delay_rate"),
    )
    out = rate.join(prior, "flight_month", "left")
    return out.select(
        "flight_month",
        "delay_rate",
        "prior_delay_rate",
        (F.col("delay_rate") - F.col("prior_delay_rate")).alias("change"),
    )


def carrier_on_time_rank(flights: DataFrame, min_legs: int = 100) -> DataFrame:
    """Carriers ranked by on-time rate within each year (enough flights only)."""
    per = (
        flights.where(not_cancelled() & F.col("UniqueCarrier").isNotNull())
        .groupBy("Year", "UniqueCarrier")
        .agg(
            F.count(F.lit(1)).alias("operated"),
            F.count_if(is_delayed("DepDelay", "ArrDelay")).alias("delayed"),
        )
        .where(F.col("operated") >= min_legs)
    )
    rated = per.select(
        "Year", "UniqueCarrier", "operated",
        (F.lit(1.0) - F.col("delayed") / F.col("operated")).alias("on_time_rate"),
    )
    rank = F.rank().over(Window.partitionBy("Year").orderBy(F.desc("on_time_rate")))
    return rated.withColumn("rank", rank.cast("int"))


def route_changes(flights: DataFrame) -> DataFrame:
    """Routes that start ('added') or stop ('dropped') being served year to year."""
    bounds = flights.agg(F.min("Year").alias("lo"), F.max("Year").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return flights.sparkSession.createDataFrame(
            [], "Year bigint, Origin string, Dest string, change string"
        )
    lo, hi = bounds["lo"] + 1, bounds["hi"]
    served = flights.where(not_cancelled()).select("Year", "Origin", "Dest").distinct()
    shifted = served.select((F.col("Year") + 1).alias("Year"), "Origin", "Dest")
    keys = ["Year", "Origin", "Dest"]
    added = served.join(shifted, keys, "left_anti").withColumn("change", F.lit("added"))
    dropped = shifted.join(served, keys, "left_anti").withColumn("change", F.lit("dropped"))
    both = added.unionByName(dropped)
    return both.where(F.col("Year").between(lo, hi)).select("Year", "Origin", "Dest", "change")


def _tail_day_legs(flights: DataFrame) -> DataFrame:
    """Distinct operated legs per aircraft-day, one row per scheduled departure.

    Exact repeats count once; only rows that repeat are compared in full, so
    the others travel with the few columns used here.  Aircraft-days
    where two legs share a scheduled departure are dropped (their order is
    unknown).  Rows per aircraft-day are then bounded by distinct departure
    clocks, so the window below never holds an unbounded group.
    """
    distinct = distinct_with_copies(flights.where(not_cancelled() & F.col("TailNum").isNotNull()))
    dated = distinct.withColumn("date", safe_flight_date()).where(F.col("date").isNotNull())
    legs = dated.groupBy("TailNum", "date", "CRSDepTime").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("Origin").alias("Origin"),
        F.first("Dest").alias("Dest"),
        F.first("ArrDelay").alias("ArrDelay"),
        F.first("DepDelay").alias("DepDelay"),
    )
    # In the order that all readers of the legs need too, so that a task sorts them once.
    day = Window.partitionBy("TailNum", "date").orderBy("CRSDepTime")
    whole_day = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return legs.withColumn("clash", F.max("n").over(whole_day) > 1).where(~F.col("clash"))


def tail_rotation(flights: DataFrame) -> DataFrame:
    """Per aircraft-day with two or more legs: legs, breaks in the chain, ends."""
    legs = _tail_day_legs(flights)
    order = Window.partitionBy("TailNum", "date").orderBy("CRSDepTime")
    prev_dest = F.lag("Dest").over(order)
    marked = legs.select(
        "TailNum", "date", "CRSDepTime", "Origin", "Dest",
        (prev_dest.isNotNull() & ~prev_dest.eqNullSafe(F.col("Origin"))).alias("brk"),
    )
    out = marked.groupBy("TailNum", "date").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if("brk").alias("breaks"),
        F.min_by("Origin", "CRSDepTime").alias("first_origin"),
        F.max_by("Dest", "CRSDepTime").alias("last_dest"),
    )
    return out.where(F.col("legs") >= 2)


def turnaround_recovery(flights: DataFrame) -> DataFrame:
    """Per airport, the delay that late aircraft bring in and how much of it they take out again."""
    order = Window.partitionBy("TailNum", "date").orderBy("CRSDepTime")
    turns = _tail_day_legs(flights).select(
        F.col("Origin").alias("airport"),
        "DepDelay",
        F.lag("Dest").over(order).alias("came_to"),
        F.lag("ArrDelay").over(order).alias("late"),
    )
    carried = F.greatest(F.least("late", "DepDelay"), F.lit(0.0))
    return (
        turns.where("airport = came_to and late > 0 and DepDelay is not null")
        .groupBy("airport")
        .agg(F.count(F.lit(1)).alias("late_turns"), F.sum("late").alias("inbound_minutes"), F.sum(carried).alias("carried_minutes"))
        .withColumn("recovered_share", 1 - F.col("carried_minutes") / F.col("inbound_minutes"))
    )


def late_chains(flights: DataFrame, threshold: float = 15) -> DataFrame:
    """Aircraft-days with lateness carried over two or more consecutive legs."""
    legs = _tail_day_legs(flights).withColumn(
        "late", F.coalesce(F.col("ArrDelay") >= threshold, F.lit(False))
    )
    order = Window.partitionBy("TailNum", "date").orderBy("CRSDepTime")
    # Legs of one late run share the count of on-time legs before them.
    run = F.sum(F.when(~F.col("late"), 1).otherwise(0)).over(
        order.rowsBetween(Window.unboundedPreceding, 0)
    )
    runs = (
        legs.withColumn("run", run)
        .groupBy("TailNum", "date", "run")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("length"))
    )
    return (
        runs.groupBy("TailNum", "date")
        .agg(F.sum("n").alias("legs"), F.sum("length").alias("late_legs"), F.max("length").alias("longest_run"))
        .where(F.col("longest_run") >= 2)
    )


def disruption_episodes(flights: DataFrame, min_flights: int = 5, rate: float = 0.2) -> DataFrame:
    """Maximal runs of consecutive days on which an airport cancelled many departures."""
    daily = (
        flights.withColumn("date", safe_flight_date())
        .where(F.col("date").isNotNull())
        .groupBy("Origin", "date")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("Cancelled") == 1).alias("cancelled"))
    )
    bad = daily.where(
        (F.col("flights") >= min_flights) & (F.col("cancelled") / F.col("flights") >= rate)
    )
    # Consecutive days minus their position in the run give one constant per run.
    pos = F.row_number().over(Window.partitionBy("Origin").orderBy("date"))
    keyed = bad.withColumn("run", F.date_sub("date", pos))
    return (
        keyed.groupBy("Origin", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("days"),
            F.sum("flights").cast("bigint").alias("flights"),
            F.sum("cancelled").cast("bigint").alias("cancelled"),
        )
        .drop("run")
    )


def anomalous_days(flights: DataFrame, min_legs: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Airport-days whose mean arrival delay lies ``z_limit`` deviations from usual."""
    daily = (
        arrived(flights)
        .withColumn("date", safe_flight_date())
        .where(F.col("date").isNotNull())
        .groupBy("Origin", "date")
        .agg(F.count(F.lit(1)).alias("legs"), F.avg("ArrDelay").alias("day_avg"))
        .where(F.col("legs") >= min_legs)
    )
    per_airport = Window.partitionBy("Origin")
    scored = daily.select(
        "Origin", "date", "legs", "day_avg",
        F.avg("day_avg").over(per_airport).alias("mu"),
        F.stddev_samp("day_avg").over(per_airport).alias("sd"),
        F.count(F.lit(1)).over(per_airport).alias("days"),
    )
    z = (F.col("day_avg") - F.col("mu")) / F.col("sd")
    return (
        scored.where((F.col("days") >= 2) & (F.col("sd") > 0))
        .select("Origin", "date", "legs", "day_avg", z.alias("z"))
        .where(F.abs(F.col("z")) >= z_limit)
    )


def busiest_origin(flights: DataFrame) -> str | None:
    """Origin with the most rows (ties: smallest code)."""
    top = (
        flights.where(F.col("Origin").isNotNull())
        .groupBy("Origin").count()
        .orderBy(F.desc("count"), F.asc("Origin"))
        .limit(1)
        .collect()
    )
    return top[0]["Origin"] if top else None


def _departure_index(outbound: DataFrame, keys: list[str], last_hour: int) -> DataFrame:
    """Per key, an hour-by-hour index of scheduled departure minutes.

    Entry h + 1 of ``idx`` holds, for hour h of the day (0..last_hour):
    ``before``, the departures in earlier hours, and ``mins``, the count per
    departure minute within hour h (only minutes with departures).  The hour
    axis is dense but short; minutes are sparse, so the index is bounded by
    the clock and usually much smaller.
    """
    per_minute = outbound.groupBy(*keys, "m").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_minute.groupBy(*keys, F.floor(F.col("m") / 60).alias("h")).agg(
        F.sum("n").alias("hn"), F.collect_list(F.struct("m", "n")).alias("mins")
    )
    axis = outbound.select(*keys).distinct().withColumn(
        "h", F.explode(F.sequence(F.lit(0), F.lit(last_hour)).cast("array<bigint>"))
    )
    dense = axis.join(per_hour, [*keys, "h"], "left")
    earlier = Window.partitionBy(*keys).orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    dense = dense.withColumn("before", F.coalesce(F.sum("hn").over(earlier), F.lit(0)).cast("bigint"))
    entry = F.struct(
        F.col("h"), F.col("before"),
        F.coalesce(F.col("mins"), F.array().cast("array<struct<m:bigint,n:bigint>>")).alias("mins"),
    )
    return dense.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda e: e.dropFields("h")).alias("idx")
    )


def hub_connections(
    flights: DataFrame, hub: str | None = None, min_gap: int = 45, max_gap: int = 180, buffer: int = 30
) -> DataFrame:
    """Connecting inbound-outbound pairs at the hub per day, and those at risk.

    A pair connects when the scheduled gap is ``min_gap`` to ``max_gap``
    minutes; it is at risk when the inbound arrival delay exceeds the gap
    minus ``buffer``.  Pairs are counted, never listed: outbound departures
    become an hour-by-hour index of departure minutes per day (and per day
    and carrier), bounded by the clock; inbound legs are grouped by (day,
    carrier, arrival minute, last at-risk minute) and each group reads its
    counts as differences of three cumulative lookups.  The work grows with
    legs and days, not with pairs.
    """
    if hub is None:
        hub = busiest_origin(flights)
    dated = flights.withColumn("date", safe_flight_date()).where(F.col("date").isNotNull())
    arr_min = clock_minutes("CRSArrTime")
    # Last departure minute at risk: gap < delay + buffer, i.e. m <= ceil(a + delay + buffer) - 1.
    risk_last = F.least(
        arr_min + max_gap, F.ceil(arr_min + fill_delay("ArrDelay") + buffer).cast("bigint") - 1
    )
    inbound = (
        dated.where(
            (F.col("Dest") == hub)
            & not_cancelled()
            & ~F.coalesce(F.col("Diverted") == 1, F.lit(False))
            & F.col("CRSArrTime").isNotNull()
        )
        .groupBy(
            "date",
            F.col("UniqueCarrier").alias("carrier"),
            arr_min.alias("a"),
            F.greatest(risk_last, arr_min + (min_gap - 1)).alias("u"),
        )
        .agg(F.count(F.lit(1)).alias("n_in"))
    )
    outbound = dated.where(
        (F.col("Origin") == hub) & not_cancelled() & F.col("CRSDepTime").isNotNull()
    ).select("date", F.col("UniqueCarrier").alias("carrier"), clock_minutes("CRSDepTime").alias("m"))
    bounds = inbound.agg(F.max("a")).collect()[0][0]
    top_out = outbound.agg(F.max("m")).collect()[0][0]
    if bounds is None or top_out is None:
        return flights.sparkSession.createDataFrame(
            [], "date date, same_carrier boolean, pairs bigint, at_risk bigint"
        )
    last_hour = int(max(bounds + max_gap, top_out)) // 60

    def at(minute):
        # Departures at or before ``minute``: earlier hours plus this hour's
        # minutes up to it (0 before the day starts).
        hour = F.least(F.floor(minute / 60), F.lit(last_hour))
        e = F.element_at(F.col("idx"), (hour + 1).cast("int"))
        within = F.aggregate(
            F.filter(e["mins"], lambda x: x["m"] <= minute), F.lit(0).cast("bigint"),
            lambda acc, x: acc + x["n"],
        )
        return F.when(minute < 0, F.lit(0)).otherwise(e["before"] + within)

    def counted(index: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        joined = inbound.join(index, keys)
        lo = at(F.col("a") + (min_gap - 1))
        pairs = (at(F.col("a") + max_gap) - lo) * F.col("n_in")
        risk = (at(F.col("u")) - lo) * F.col("n_in")
        return joined.groupBy("date").agg(
            F.sum(pairs).alias(f"{prefix}_pairs"), F.sum(risk).alias(f"{prefix}_risk")
        )

    every = counted(_departure_index(outbound, ["date"], last_hour), ["date"], "all")
    same = counted(
        _departure_index(outbound.where(F.col("carrier").isNotNull()), ["date", "carrier"], last_hour),
        ["date", "carrier"],
        "same",
    )
    day = every.join(same, "date", "left").fillna(0, ["same_pairs", "same_risk"])
    same_rows = day.select(
        "date", F.lit(True).alias("same_carrier"),
        F.col("same_pairs").cast("bigint").alias("pairs"),
        F.col("same_risk").cast("bigint").alias("at_risk"),
    )
    other_rows = day.select(
        "date", F.lit(False).alias("same_carrier"),
        (F.col("all_pairs") - F.col("same_pairs")).cast("bigint").alias("pairs"),
        (F.col("all_risk") - F.col("same_risk")).cast("bigint").alias("at_risk"),
    )
    return same_rows.unionByName(other_rows).where(F.col("pairs") > 0)


def tail_utilization_gaps(flights: DataFrame) -> DataFrame:
    """Idle days between an aircraft's flying days.

    Over flights that operated with a tail number and a date: per aircraft,
    its flying days, first and last day, and the longest and mean gap in
    days between consecutive flying days (NULL with a single flying day).
    Days are first reduced to one row per aircraft-day, so the window holds
    at most one row per calendar day.
    """
    days = (
        flights.where(not_cancelled() & F.col("TailNum").isNotNull())
        .select("TailNum", safe_flight_date().alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    prev = F.lag("date").over(Window.partitionBy("TailNum").orderBy("date"))
    gaps = days.withColumn("gap", F.datediff("date", prev))
    return gaps.groupBy("TailNum").agg(
        F.count(F.lit(1)).alias("flying_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("gap").cast("bigint").alias("max_gap_days"),
        F.avg("gap").alias("avg_gap_days"),
    )
