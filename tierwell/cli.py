"""The command line. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tierwell.datasets.lineitem import LINEITEM
from tierwell.datasets.taxi import TAXI
from tierwell.errors import LakeError
from tierwell.jobs.catalog import discover_jobs
from tierwell.periods import Period
from tierwell.plans import erasure, silver, upkeep
from tierwell.plans.lake import Lake
from tierwell.plans.run import FULL, INCREMENTAL, resume_lake, run_lake
from tierwell.plans.status import period_status
from tierwell.session import build_session
from tierwell.sources.drift import detect_schema_drift
from tierwell.sources.landing import LandingFolder
from tierwell.tables.namespace import Namespace
from tierwell.tables.scratch import scratch_scope

DATASETS = {dataset.name: dataset for dataset in (TAXI, LINEITEM)}

Options = argparse.Namespace


def _build_lake(options: Options) -> Lake:
    namespace = Namespace(
        build_session(), options.namespace or options.dataset, options.location
    )
    return Lake(namespace, DATASETS[options.dataset])


def _build_landing_folder(options: Options) -> LandingFolder:
    return LandingFolder(
        build_session(), options.landing, DATASETS[options.dataset].naming
    )


def _show_results(results: Mapping[str, DataFrame], limit: int | None = None) -> None:
    for title, rows in results.items():
        print(title)
        rows.show(rows.count() if limit is None else limit, truncate=False)


def _print_periods(what: str, periods: Sequence[Period]) -> None:
    print(f"{what}: {', '.join(map(str, periods)) or 'nothing'}")


def run(options: Options) -> None:
    """Load bronze, curate silver, publish the gold views and show them."""
    lake = _build_lake(options)
    views = run_lake(
        lake.dataset,
        options.landing,
        lake.namespace,
        options.mode,
        options.periods,
        options.loaded_at,
        options.allow_new_columns,
    )
    _show_results(views, options.rows)


def resume(options: Options) -> None:
    """Finish a run that stopped after bronze."""
    _print_periods("Curated", resume_lake(_build_lake(options)))


def curate(options: Options) -> None:
    """Rebuild all of silver from bronze, and keep the rejected rows if asked to."""
    lake = _build_lake(options)
    silver.rebuild(lake, options.keep_rejected)
    lake.publish_views()


def erase(options: Options) -> None:
    """Remove the rows that meet an SQL condition from every layer, now and in later loads."""
    _print_periods(
        "Erased from", erasure.erase(_build_lake(options), options.condition)
    )


def status(options: Options) -> None:
    """Show what each month needs next."""
    months = period_status(_build_lake(options), _build_landing_folder(options))
    _show_results({"Months": months.orderBy("year", "month")})


def drift(options: Options) -> None:
    """Show the columns of monthly files that differ from the declared types."""
    report = detect_schema_drift(
        _build_landing_folder(options), DATASETS[options.dataset].types
    )
    _show_results({"Differences": report.filter("status <> 'same'")})


def inspect(options: Options) -> None:
    """List the tables and views with their sizes, or run SQL over them."""
    lake = _build_lake(options)
    lake.reopen()
    lake.namespace.use()
    rows = lake.spark.sql(options.sql) if options.sql else lake.namespace.inventory()
    _show_results({lake.namespace.name: rows}, options.rows if options.sql else None)


def compact(options: Options) -> None:
    """Rewrite the months of silver whose files are too many or too large."""
    _print_periods(
        "Compacted", upkeep.compact(_build_lake(options).silver, options.max_file_rows)
    )


def export(options: Options) -> None:
    """Write some months of silver to a new Parquet folder."""
    upkeep.export_periods(_build_lake(options).silver, options.periods, options.folder)


def jobs(_: Options) -> None:
    """List the ready-to-run jobs."""
    for name, function in discover_jobs().items():
        print(f"{name}: {function.__doc__.splitlines()[0]}")


def job(options: Options) -> None:
    """Run one of the ready-to-run jobs on a data folder."""
    spark = build_session()
    with scratch_scope(spark):
        rows = discover_jobs()[options.name](spark, options.data_dir)
        if options.output:
            rows.write.parquet(options.output)
        else:
            _show_results({options.name: rows}, options.rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tierwell")
    parser.add_argument("--dataset", choices=DATASETS, default=TAXI.name)
    parser.add_argument(
        "--namespace", help="the lake's database; by default the dataset's name"
    )
    parser.add_argument(
        "--location", help="its folder; by default in Spark's warehouse"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show of a view, query or job"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable[[Options], None]) -> argparse.ArgumentParser:
        own = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        return own

    own = command(run)
    own.add_argument("landing")
    own.add_argument("--mode", choices=(FULL, INCREMENTAL), default=FULL)
    own.add_argument(
        "--periods", nargs="+", metavar="YYYY-MM", help="for incremental mode"
    )
    own.add_argument(
        "--loaded-at", type=datetime.fromisoformat, help="the stamp; by default now"
    )
    own.add_argument("--allow-new-columns", action="store_true")
    command(resume)
    command(curate).add_argument("--keep-rejected", action="store_true")
    command(erase).add_argument("condition")
    command(status).add_argument("landing")
    command(drift).add_argument("landing")
    command(inspect).add_argument("--sql")
    command(compact).add_argument("--max-file-rows", type=int, default=10_000_000)
    own = command(export)
    own.add_argument("folder")
    own.add_argument("--periods", nargs="+", metavar="YYYY-MM", required=True)
    command(jobs)
    own = command(job)
    own.add_argument("name", choices=discover_jobs(), metavar="name")
    own.add_argument("data_dir")
    own.add_argument("--output", help="a new Parquet folder for the whole result")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Exit with 1 and a one-line reason if the lake refuses a request."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tierwell").setLevel(logging.INFO)
    try:
        options.action(options)
    except LakeError as refusal:
        print(f"{refusal.cause}: {refusal}", file=sys.stderr)
        return 1
    return 0
