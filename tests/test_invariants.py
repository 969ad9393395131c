"""Invariants across jobs: reports cover every fact row; the runner lists every job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerolake.__main__ import available_jobs, main
from aerolake.operators import reports
from aerolake.plans import fact_jobs


def test_reports_cover_every_fact_row(spark, odd_dir):
    fact = fact_jobs.fact_plan(spark, odd_dir)
    n = fact.count()
    for report in (reports.monthly_delay_report, reports.origin_airport_delay_report,
                   reports.origin_city_delay_report, reports.city_pair_delay_report,
                   reports.aircraft_type_delay_report):
        assert report(fact).agg(F.sum("flights")).collect()[0][0] == n


def test_runner_lists_jobs(capsys):
    jobs = available_jobs()
    assert "monthly_delay_report" in jobs and "build_flight_fact" in jobs
    try:
        main(["--help"])
    except SystemExit:
        pass
    assert "monthly_delay_report" in capsys.readouterr().out
