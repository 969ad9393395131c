"""Jobs for rankings, time windows, aircraft rotations, hub connections and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import clocks, delay_factors, sequences, sketches, timetable
from aerolake.sources.tables import read_flights


def top_delayed_routes_by_month(spark: SparkSession, tables_dir: str, k: int = 10, min_legs: int = 20) -> DataFrame:
    """Per month, the routes with the worst mean arrival delay (enough flights only)."""
    return sequences.top_delayed_routes(read_flights(spark, tables_dir), k, min_legs)


def busiest_airports_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest origin airports of each year, ties sharing a rank."""
    return sequences.busiest_airports(read_flights(spark, tables_dir))


def airport_rolling_delay_3m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month rolling mean arrival delay per origin airport."""
    return sequences.rolling_arrival_delay(read_flights(spark, tables_dir))


def monthly_delay_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's delay rate beside the same month a year earlier."""
    return sequences.delay_rate_year_over_year(read_flights(spark, tables_dir))


def carrier_on_time_rank_by_year(spark: SparkSession, tables_dir: str, min_legs: int = 100) -> DataFrame:
    """Carriers ranked by on-time rate per year (enough flights only)."""
    return sequences.carrier_on_time_rank(read_flights(spark, tables_dir), min_legs)


def routes_added_dropped_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed routes that start or stop being flown from one year to the next."""
    return sequences.route_changes(read_flights(spark, tables_dir))


def tail_rotation_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aircraft-day: legs, breaks in the chain of airports, first and last airport."""
    return sequences.tail_rotation(read_flights(spark, tables_dir))


def late_aircraft_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft-days where lateness carried over two or more consecutive legs."""
    return sequences.late_chains(read_flights(spark, tables_dir))


def airport_disruption_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days on which an airport cancelled many departures."""
    return sequences.disruption_episodes(read_flights(spark, tables_dir))


def anomalous_airport_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport-days whose mean arrival delay lies far outside the airport's usual range."""
    return sequences.anomalous_days(read_flights(spark, tables_dir))


def hub_connection_pairs(spark: SparkSession, tables_dir: str, hub: str | None = None) -> DataFrame:
    """Connecting itineraries through the hub per day, and those put at risk by delays."""
    return sequences.hub_connections(read_flights(spark, tables_dir), hub)


def approx_distinct_tails_by_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct aircraft per carrier and year."""
    return sketches.approx_distinct_tails(read_flights(spark, tables_dir))


def approx_delay_quantiles_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per airport."""
    return sketches.nearest_delay_quantiles(read_flights(spark, tables_dir))


def exact_delay_quantiles_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile delay per carrier-year."""
    return sketches.exact_delay_quantiles(read_flights(spark, tables_dir))


def stratified_flight_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible 1% sample of flights, every year and carrier in proportion."""
    return sketches.stored_row_sample(read_flights(spark, tables_dir), fraction, seed)


def tail_utilization_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle days between each aircraft's flying days, to spot parked or misrecorded aircraft."""
    return sequences.tail_utilization_gaps(read_flights(spark, tables_dir))


def turnaround_delay_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where late aircraft make up time on the ground, and where the delay goes on."""
    return sequences.turnaround_recovery(read_flights(spark, tables_dir))


def carrier_delay_vs_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's delayed flights against the usual share at its airports and months."""
    return delay_factors.carrier_delay_vs_expected(read_flights(spark, tables_dir))


def delay_factor_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each factor of time and place explains delays and cancellations."""
    return delay_factors.delay_factor_strength(read_flights(spark, tables_dir))


def airport_clock_offsets(spark: SparkSession, tables_dir: str, hub: str | None = None) -> DataFrame:
    """How far each airport's local clock is ahead of the hub's (default: the busiest origin)."""
    flights = read_flights(spark, tables_dir)
    return clocks.clock_offsets(flights, hub or sequences.busiest_origin(flights))


def airborne_flights_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights under way at each full hour, all airports on the hub's clock."""
    return clocks.airborne_by_hour(read_flights(spark, tables_dir), airport_clock_offsets(spark, tables_dir))


def rebuild_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which flight was scheduled on which weekday, at what times and over which period."""
    return timetable.timetable(read_flights(spark, tables_dir))
