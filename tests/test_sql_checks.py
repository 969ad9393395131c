"""Each job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from aerolake.plans import analysis_jobs, fact_jobs, ingest_jobs, network_jobs, quality_jobs, report_jobs
from aerolake.sql_checks import load_sql_checks
from tests.compare import assert_same_rows

JOBS = {
    "monthly_delay_report": fact_jobs.monthly_delay_report,
    "origin_airport_delay_report": fact_jobs.origin_airport_delay_report,
    "origin_city_delay_report": fact_jobs.origin_city_delay_report,
    "city_pair_delay_report": fact_jobs.city_pair_delay_report,
    "aircraft_type_delay_report": fact_jobs.aircraft_type_delay_report,
    "dest_airport_delay_report": report_jobs.dest_airport_delay_report,
    "carrier_monthly_performance": report_jobs.carrier_monthly_performance,
    "route_delay_report": report_jobs.route_delay_report,
    "departure_hour_delay_profile": report_jobs.departure_hour_delay_profile,
    "day_of_week_delay_profile": report_jobs.day_of_week_delay_profile,
    "distance_band_delay_report": report_jobs.distance_band_delay_report,
    "state_delay_report": report_jobs.state_delay_report,
    "plane_age_delay_report": report_jobs.plane_age_delay_report,
    "taxi_out_congestion_by_airport_hour": report_jobs.taxi_out_congestion_by_airport_hour,
    "arrival_delay_histogram": report_jobs.arrival_delay_histogram,
    "monthly_report_rollup": report_jobs.monthly_report_rollup,
    "cancellation_reason_pivot": report_jobs.cancellation_reason_pivot,
    "cancellation_reasons_by_month": report_jobs.cancellation_reasons_by_month,
    "carrier_market_share_by_airport": report_jobs.carrier_market_share_by_airport,
    "competing_carriers_per_route": report_jobs.competing_carriers_per_route,
    "fleet_utilization_by_tail_month": report_jobs.fleet_utilization_by_tail_month,
    "diversion_report_by_airport": report_jobs.diversion_report_by_airport,
    "delay_cause_minutes_by_month": report_jobs.delay_cause_minutes_by_month,
    "delay_cause_share_by_carrier": report_jobs.delay_cause_share_by_carrier,
    "conflicting_flight_records": quality_jobs.conflicting_flight_records,
    "delay_cause_sum_mismatch": quality_jobs.delay_cause_sum_mismatch,
    "orphan_code_report": quality_jobs.orphan_code_report,
    "route_distance_conflicts": quality_jobs.route_distance_conflicts,
    "lookup_duplicate_key_report": quality_jobs.lookup_duplicate_key_report,
    "manufacturer_name_variants": quality_jobs.manufacturer_name_variants,
    "flights_quality_profile": quality_jobs.flights_quality_profile,
    "busiest_airports_rank_by_year": analysis_jobs.busiest_airports_rank_by_year,
    "airport_rolling_delay_3m": analysis_jobs.airport_rolling_delay_3m,
    "monthly_delay_year_over_year": analysis_jobs.monthly_delay_year_over_year,
    "carrier_on_time_rank_by_year": analysis_jobs.carrier_on_time_rank_by_year,
    "routes_added_dropped_by_year": analysis_jobs.routes_added_dropped_by_year,
    "exact_delay_quantiles_by_carrier": analysis_jobs.exact_delay_quantiles_by_carrier,
    "airport_disruption_episodes": analysis_jobs.airport_disruption_episodes,
    "hub_connection_pairs": analysis_jobs.hub_connection_pairs,
    "staged_flights": fact_jobs.staged_flights,
    "build_flight_fact": fact_jobs.build_flight_fact,
    "flight_delay_flags": fact_jobs.flight_delay_flags,
    "fact_month_range_slice": fact_jobs.fact_month_range_slice,
    "top_delayed_routes_by_month": analysis_jobs.top_delayed_routes_by_month,
    "tail_rotation_continuity": analysis_jobs.tail_rotation_continuity,
    "late_aircraft_chains": analysis_jobs.late_aircraft_chains,
    "anomalous_airport_days": analysis_jobs.anomalous_airport_days,
    "distance_vs_coordinates_check": quality_jobs.distance_vs_coordinates_check,
    "flights_before_plane_registration": quality_jobs.flights_before_plane_registration,
    "flight_duplicate_removal": quality_jobs.flight_duplicate_removal,
    "flights_validation_split": quality_jobs.flights_validation_split,
    "manifest_file_index": ingest_jobs.manifest_file_index,
    "resolve_year_file_sources": ingest_jobs.resolve_year_file_sources,
    "manifest_load_reconciliation": ingest_jobs.manifest_load_reconciliation,
    "load_lookup_tables": ingest_jobs.load_lookup_tables,
    "load_flights_table": ingest_jobs.load_flights_table,
    "redelivery_diff": ingest_jobs.redelivery_diff,
    "hub_hop_distance": network_jobs.hub_hop_distance,
    "route_network_components": network_jobs.route_network_components,
    "schedule_padding_by_route": report_jobs.schedule_padding_by_route,
    "carrier_route_share_shift": report_jobs.carrier_route_share_shift,
    "turnaround_delay_recovery": analysis_jobs.turnaround_delay_recovery,
    "carrier_delay_vs_expected": analysis_jobs.carrier_delay_vs_expected,
    "delay_factor_strength": analysis_jobs.delay_factor_strength,
    "tail_utilization_gaps": analysis_jobs.tail_utilization_gaps,
    "rebuild_timetable": analysis_jobs.rebuild_timetable,
}

CHECKS = load_sql_checks()


@pytest.mark.parametrize("name", sorted(n for n in CHECKS if n in JOBS))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    df = JOBS[name](spark, tables)
    assert_same_rows(df, tables, CHECKS[name])


def test_every_sql_check_has_a_job():
    assert set(CHECKS) <= set(JOBS) | set(EXTRA_JOBS)


# Jobs checked by SQL in other test modules.
EXTRA_JOBS: set[str] = set()
