"""Run one job from the command line and show or save its result.

    python -m dxflow intake.current_assessments /data/intake
    python -m dxflow preparation.train_test_split /data/intake --param test_size=0.33
    python -m dxflow evaluation.profile_columns /data/intake --output /shared/profile

The job is ``<module>.<function>`` under ``dxflow.plans``; parameters are
passed as ``name=value`` (numbers are converted). With ``--output`` the rows
are written there as Parquet (the folder must not exist); otherwise the first
rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dxflow", description="Run one dxflow job.")
    parser.add_argument("job", help="<module>.<function> under dxflow.plans, e.g. intake.current_assessments")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--output", help="write the rows here as Parquet instead of showing them")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("the job must be given as <module>.<function>")
    job = getattr(importlib.import_module(f"dxflow.plans.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"dxflow {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
