"""Physical plans: broadcast lookups, no Python in the row path, pruned scans."""

from __future__ import annotations

import pytest

from aerolake.__main__ import available_jobs
from aerolake.plans import fact_jobs, report_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_uses_four_broadcast_joins(spark, small_dir):
    plan = _plan(fact_jobs.fact_plan(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan


def _read_columns(df) -> set[str]:
    text = df._jdf.queryExecution().executedPlan().toString()
    schema = text.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    return {field.split(":", 1)[0] for field in schema.split(",")}


def test_reports_read_only_needed_columns(spark, small_dir):
    got = _read_columns(report_jobs.dest_airport_delay_report(spark, small_dir))
    assert got == {"Dest", "Cancelled", "Diverted", "DepDelay", "ArrDelay"}


PLANNED_ONLY = [
    "monthly_delay_report", "origin_airport_delay_report", "origin_city_delay_report",
    "city_pair_delay_report", "aircraft_type_delay_report", "flight_delay_flags", "staged_flights",
    "dest_airport_delay_report", "carrier_monthly_performance", "route_delay_report",
    "monthly_report_rollup", "cancellation_reason_pivot", "competing_carriers_per_route",
    "conflicting_flight_records", "flights_quality_profile", "orphan_code_report",
    "top_delayed_routes_by_month", "airport_rolling_delay_3m", "tail_rotation_continuity",
    "late_aircraft_chains", "anomalous_airport_days", "exact_delay_quantiles_by_carrier",
    "approx_delay_quantiles_by_airport", "landing_file_header_check", "redelivery_diff",
    "manifest_file_index", "schedule_padding_by_route", "carrier_route_share_shift",
    "tail_utilization_gaps", "hub_connection_pairs", "flights_before_plane_registration",
]


@pytest.mark.parametrize("name", PLANNED_ONLY)
def test_no_python_in_row_path(spark, small_dir, name):
    plan = _plan(available_jobs()[name](spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
