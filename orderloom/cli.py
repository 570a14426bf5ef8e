"""The command line. The exit status is 0 on success, 1 if a step failed, and 3 if the data tests did."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import (
    adhoc,
    incremental,
    named_tables,
    publishing,
    refresh,
    reports,
)
from orderloom.plans.model import MODEL_VIEW
from orderloom.queries import (
    assistant,
    defects,
    delivery,
    feed,
    orders,
    predictions,
    restaurants,
    retention,
    streams,
)
from orderloom.session import build_session
from orderloom.settings import (
    DEFAULT_PRICES,
    DEFAULT_RULES,
    DEFAULT_USAGE,
    ModelRules,
    TokenPrices,
    UsagePlan,
)
from orderloom.sources.tables import SCHEMAS
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.feed import start_landing

log = logging.getLogger(__name__)

SUCCESS, STEP_FAILED, TESTS_FAILED = 0, 1, 3

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        feed,
        restaurants,
        orders,
        delivery,
        retention,
        assistant,
        defects,
        streams,
        predictions,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _build_model_rules(options: argparse.Namespace) -> ModelRules:
    return ModelRules(
        options.late_over, options.reorder_days, options.label_cutoff, options.areas
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.show, truncate=60)
    return SUCCESS


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    aliases = _read_table(spark, options.aliases, "restaurant_aliases")
    warehouse = Warehouse.open(spark, options.warehouse)
    result = refresh.refresh(
        options.feed,
        aliases,
        warehouse,
        _build_model_rules(options),
        gate=not options.no_gate,
    )
    return SUCCESS if result.published else TESTS_FAILED


def _merge(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = Warehouse.open(spark, options.warehouse)
    rules = _build_model_rules(options)
    loads = _read_table(spark, options.loads, "orders_raw")
    aliases = _read_table(spark, options.aliases, "restaurant_aliases")
    target_table = incremental.incremental_model_table(warehouse)
    incremental.merge_loads(target_table, loads, aliases, rules)
    if (
        options.publish
        and not publishing.publish(target_table.read(), warehouse, rules).published
    ):
        return TESTS_FAILED
    return SUCCESS


def _watch(spark: SparkSession, options: argparse.Namespace) -> int:
    start_landing(
        options.feed, Warehouse.open(spark, options.warehouse), options.every
    ).awaitTermination()
    return SUCCESS


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    reports.write_reports(
        Warehouse.open(spark, options.warehouse),
        options.only or reports.model_reports(),
    )
    return SUCCESS


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.parquet:
        return _output_result(
            adhoc.query_parquet(spark, options.parquet, options.view, options.query),
            options,
        )
    warehouse = Warehouse.open(spark, options.warehouse)
    allowed_tables = named_tables.register_stored_tables(warehouse)
    if publishing.model_table(warehouse).exists():
        publishing.open_model(warehouse)
        allowed_tables.append(MODEL_VIEW)
    return _output_result(
        adhoc.build_validated_query(spark, options.query, allowed_tables), options
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    return _output_result(
        JOBS[options.job](spark, options.data, **_get_job_arguments(options)), options
    )


def _get_job_arguments(options: argparse.Namespace) -> dict[str, object]:
    """Return the non-default CLI options, keyed by job parameter name."""
    prices = TokenPrices(options.price_in, options.price_out)
    usage = UsagePlan(options.users, options.per_day)
    arguments = {
        "warehouse_dir": options.warehouse,
        "area": options.area,
        "count": options.count,
        "seed": options.seed,
        "prices": None if prices == DEFAULT_PRICES else prices,
        "usage": None if usage == DEFAULT_USAGE else usage,
    }
    return {name: value for name, value in arguments.items() if value is not None}


def _cutoff(text: str) -> date | None:
    return None if text == "auto" else date.fromisoformat(text)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )

    model_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    model_args.add_argument(
        "--late-over",
        type=int,
        default=DEFAULT_RULES.late_over_minutes,
        metavar="MINUTES",
    )
    model_args.add_argument(
        "--aliases", required=True, help="Parquet table of alias rules"
    )
    model_args.add_argument(
        "--reorder-days", type=int, default=DEFAULT_RULES.reorder_days, metavar="DAYS"
    )
    model_args.add_argument(
        "--label-cutoff",
        type=_cutoff,
        default=DEFAULT_RULES.label_cutoff,
        metavar="DATE|auto",
    )
    model_args.add_argument(
        "--areas",
        type=int,
        default=DEFAULT_RULES.expected_areas,
        help="areas that the tests expect",
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--out", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --out",
    )

    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs that 'run' offers")

    command = commands.add_parser(
        "refresh",
        parents=[model_args],
        help="rebuild everything from a folder of CSV files",
    )
    command.add_argument("--feed", required=True, help="folder of CSV files")
    command.add_argument(
        "--no-gate", action="store_true", help="publish even if a data test fails"
    )
    command.set_defaults(action=_refresh)

    command = commands.add_parser(
        "merge",
        parents=[model_args],
        help="merge a batch of loads into the stored model",
    )
    command.add_argument("--loads", required=True, help="Parquet table of raw rows")
    command.add_argument(
        "--publish",
        action="store_true",
        help="then publish the merged model if its tests pass",
    )
    command.set_defaults(action=_merge)

    command = commands.add_parser(
        "watch", parents=[warehouse_args], help="land CSV files as they arrive"
    )
    command.add_argument("--feed", required=True, help="folder to watch")
    command.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    command.set_defaults(action=_watch)

    command = commands.add_parser(
        "report",
        parents=[warehouse_args],
        help="store the reports on the published model",
    )
    command.add_argument(
        "--only",
        nargs="+",
        choices=reports.model_reports(),
        metavar="REPORT",
        help="%(choices)s",
    )
    command.set_defaults(action=_report)

    command = commands.add_parser(
        "sql", parents=[output_args], help="query a warehouse or any Parquet data"
    )
    command.add_argument("query", help="one read-only Spark SQL query")
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--warehouse",
        help=f"folder whose {', '.join(named_tables.TABLE_NAMES)} the query reads",
    )
    source.add_argument("--parquet", help="Parquet file or folder that the query reads")
    command.add_argument(
        "--view", default=MODEL_VIEW, help="the name of --parquet in the query"
    )
    command.set_defaults(action=_sql)

    command = commands.add_parser(
        "run", parents=[output_args], help="run one job over a folder of input tables"
    )
    command.add_argument("job", choices=JOBS, metavar="JOB")
    command.add_argument("--data", required=True, help="folder of the input tables")
    command.add_argument(
        "--warehouse", help="where a job that stores tables keeps them"
    )
    command.add_argument("--area")
    command.add_argument("--count", type=int, help="length of a top list")
    command.add_argument("--seed", type=int)
    command.add_argument(
        "--price-in",
        type=float,
        default=DEFAULT_PRICES.price_in,
        help="USD per million tokens",
    )
    command.add_argument(
        "--price-out",
        type=float,
        default=DEFAULT_PRICES.price_out,
        help="USD per million tokens",
    )
    command.add_argument("--users", type=int, default=DEFAULT_USAGE.users)
    command.add_argument(
        "--per-day",
        type=int,
        default=DEFAULT_USAGE.questions_per_day,
        help="questions per user",
    )
    command.set_defaults(action=_run)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return SUCCESS
    if options.command == "run":
        unsupported_args = (
            _get_job_arguments(options).keys()
            - inspect.signature(JOBS[options.job]).parameters.keys()
        )
        if unsupported_args:
            parser.error(
                f"{options.job} has no use for: {', '.join(sorted(unsupported_args))}"
            )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        return options.action(spark or build_session(), options)
    except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
        log.error("%s failed: %s", options.command, error)
        return STEP_FAILED
