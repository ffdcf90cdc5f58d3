"""Run one job over a folder of landed tables and write its result.

    spark-submit cardtide/__main__.py plans.seasonal.season_twa /data/landed /data/out/season_twa
    python -m cardtide plans.market.standard_market_size /data/landed /data/out/market --format csv

The job is named by its module under ``cardtide`` and its function, which takes
``(spark, tables_dir)``; only jobs in ``cardtide.plans`` and
``cardtide.streaming.jobs`` can be named.  The session takes the launcher's
settings (``spark.checkpoint.dir`` among them); Spark's web UI stays off unless
``--ui`` is given.  The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardtide.session import ensure_checkpoint_dir
from cardtide.sources.sinks import CSV_OPTIONS, nested_to_json

ALLOWED_PREFIXES = ("plans.", "streaming.jobs.")


def resolve(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function named ``<module path under cardtide>.<function>``."""
    if not name.startswith(ALLOWED_PREFIXES) or name.count(".") < 2:
        raise ValueError(f"{name!r} is not a job; name one like plans.seasonal.season_twa")
    module, _, func = name.rpartition(".")
    job = getattr(importlib.import_module(f"cardtide.{module}"), func, None)
    if job is None or func.startswith("_") or not callable(job):
        raise ValueError(f"no job {func!r} in cardtide.{module}")
    return job


def run(spark: SparkSession, job: str, tables_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Run ``job`` over ``tables_dir`` and write its result to the new folder ``out_dir``."""
    ensure_checkpoint_dir(spark)
    result = resolve(job)(spark, tables_dir)
    writer = nested_to_json(result).write.options(**CSV_OPTIONS) if fmt == "csv" else result.write
    writer.mode("errorifexists").format(fmt).save(out_dir)
    return result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardtide", description="Run one cardtide job and write its result.")
    parser.add_argument("job", help="job as <module>.<function>, e.g. plans.seasonal.season_twa")
    parser.add_argument("tables_dir", help="folder holding the landed Parquet tables")
    parser.add_argument("out_dir", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="output format")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"cardtide {args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    run(spark, args.job, args.tables_dir, args.out_dir, args.format)


if __name__ == "__main__":
    main()
