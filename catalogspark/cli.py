"""Run a job from the command line: python -m catalogspark JOB DATA_DIR --out OUT_DIR"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

import yaml

from catalogspark.jobs import JOBS
from catalogspark.session import build_session, temporary_steps
from catalogspark.settings import Settings
from catalogspark.sources.store import Store

# Failure predicate for each job that gates publication. Any matching row gives exit status 1.
QUALITY_GATES = {
    "inventory_quality_gate": "blocking AND NOT passed",
    "source_error_breaker": "tripped",
}


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="catalogspark",
        description="Run a job and save its result under OUT/results/JOB.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the input tables"
    )
    parser.add_argument(
        "--out", required=True, help="the folder for outputs and reports"
    )
    parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    parser.add_argument("--config", type=Path, help="a YAML file of settings")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override one setting",
    )
    return parser


def _load_settings(args: argparse.Namespace) -> Settings:
    config = (args.config and yaml.safe_load(args.config.read_text("utf-8"))) or {}
    for override in args.set:
        name, value = override.split("=", 1)
        config[name] = yaml.safe_load(value)
    return Settings.from_mapping({**config, "out_dir": args.out})


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = _load_settings(args)
    except (OSError, TypeError, ValueError, yaml.YAMLError) as error:
        parser.error(f"invalid settings: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("catalogspark").setLevel(logging.INFO)

    spark = build_session()
    job = JOBS[args.job]
    job_kwargs = (
        {"settings": settings}
        if "settings" in inspect.signature(job).parameters
        else {}
    )
    table = Store(spark, settings.out_dir).table(f"results/{args.job}", args.format)
    with temporary_steps(spark):
        result_df = table.replace(job(spark, args.data_dir, **job_kwargs))
    print(*table.current_folders())
    return int(
        args.job in QUALITY_GATES
        and not result_df.filter(QUALITY_GATES[args.job]).isEmpty()
    )
