"""Report jobs over the stored flights table (and, for two, one lookup)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import reports
from aerolake.sources.tables import read_airports, read_flights, read_planes


def dest_airport_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays and cancellations per destination airport, the arrival side of the map."""
    return reports.dest_airport_delay_report(read_flights(spark, tables_dir))


def carrier_monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time performance of each carrier in each month."""
    return reports.carrier_monthly_performance(read_flights(spark, tables_dir))


def route_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays and cancellations per directed route, with its mean recorded distance."""
    return reports.route_delay_report(read_flights(spark, tables_dir))


def departure_hour_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How delays and cancellations vary with the scheduled departure hour."""
    return reports.departure_hour_delay_profile(read_flights(spark, tables_dir))


def day_of_week_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How delays and cancellations vary with the weekday (Monday = 1)."""
    return reports.day_of_week_delay_profile(read_flights(spark, tables_dir))


def distance_band_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays and cancellations per 250-mile distance band."""
    return reports.distance_band_delay_report(read_flights(spark, tables_dir))


def state_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays and cancellations per origin state and year, via the airport lookup."""
    return reports.state_delay_report(read_flights(spark, tables_dir), read_airports(spark, tables_dir))


def plane_age_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays and cancellations per five-year band of aircraft age."""
    return reports.plane_age_delay_report(read_flights(spark, tables_dir), read_planes(spark, tables_dir))


def taxi_out_congestion_by_airport_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and longest taxi-out per origin airport and scheduled hour."""
    return reports.taxi_out_congestion_by_airport_hour(read_flights(spark, tables_dir))


def arrival_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delays per year in 15-minute bins."""
    return reports.arrival_delay_histogram(read_flights(spark, tables_dir))


def monthly_report_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, cancellations and delays by carrier-month with month, year and total subtotals."""
    return reports.monthly_report_rollup(read_flights(spark, tables_dir))


def cancellation_reason_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations per year with one column per reason."""
    return reports.cancellation_reason_pivot(read_flights(spark, tables_dir))


def cancellation_reasons_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations per month and reason, with each reason's share."""
    return reports.cancellation_reasons_by_month(read_flights(spark, tables_dir))


def carrier_market_share_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's share of departures per origin airport and year."""
    return reports.carrier_market_share_by_airport(read_flights(spark, tables_dir))


def competing_carriers_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct carriers flying each directed route per year."""
    return reports.competing_carriers_per_route(read_flights(spark, tables_dir))


def fleet_utilization_by_tail_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs and scheduled block minutes per aircraft and month."""
    return reports.fleet_utilization_by_tail_month(read_flights(spark, tables_dir))


def diversion_report_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diversions per origin airport and year, as a share of flights operated."""
    return reports.diversion_report_by_airport(read_flights(spark, tables_dir))


def delay_cause_minutes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-delay minutes per cause and month, where causes are recorded."""
    return reports.delay_cause_minutes_by_month(read_flights(spark, tables_dir))


def delay_cause_share_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's share of attributed delay minutes per cause."""
    return reports.delay_cause_share_by_carrier(read_flights(spark, tables_dir))


def schedule_padding_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled against actual block minutes per route and year: how much padding schedules carry."""
    return reports.schedule_padding_by_route(read_flights(spark, tables_dir))


def carrier_route_share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's share of a route's legs next to the year before, to follow competition."""
    return reports.carrier_route_share_shift(read_flights(spark, tables_dir))
