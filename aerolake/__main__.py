"""Run one job from the command line.

    python -m aerolake <job> <tables_dir> [--show N] [--out PATH]

The job reads the tables in ``tables_dir`` (``flights.parquet``,
``airports.parquet``, ...).  With ``--out`` the result is written as Parquet;
otherwise the first N rows are shown.  Jobs that store tables write them
under ``spark.checkpoint.dir``, which must name a folder every executor sees.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from aerolake.plans import (
    analysis_jobs,
    fact_jobs,
    ingest_jobs,
    model_jobs,
    network_jobs,
    quality_jobs,
    report_jobs,
)
from aerolake.session import build_session

_MODULES = [fact_jobs, report_jobs, ingest_jobs, quality_jobs, analysis_jobs, network_jobs, model_jobs]


def available_jobs() -> dict:
    """Every public job function of the plans modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and params[:2] == ["spark", "tables_dir"]
                and returns in ("DataFrame", DataFrame)
            ):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="aerolake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    spark = build_session(f"aerolake-{args.job}")
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
