"""The command line: one command per job, for a scheduler to call. A failure gives a non-zero exit code."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions.dates import prior_day, to_naive_utc
from gridtally.operators.filters import HOME_RESPONDENT
from gridtally.operators.paging import COMPLETE
from gridtally.plans.archive import Archive
from gridtally.plans.corrections import reload_rewritten_files
from gridtally.plans.export import MonthlyExport
from gridtally.plans.extract import Extract, find_missing_ranges, plan_runs
from gridtally.plans.strict import StrictLoads
from gridtally.plans.warehouse import Warehouse
from gridtally.queries.catalog import catalog
from gridtally.schemas import FIELDS, Field
from gridtally.session import build_session
from gridtally.sources.api import HttpApiClient
from gridtally.sources.http import Endpoint
from gridtally.sources.stage import Stage, list_files

_SHOWN_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridtally").setLevel(logging.INFO)
    if options.command == "queries":
        for name, query in catalog().items():
            print(f"{name:30} {query.summary}")
        return 0
    return options.job(build_session(f"gridtally {options.command}"), options) or 0


def _extract(spark: SparkSession, options: argparse.Namespace) -> int:
    endpoint = Endpoint(
        options.url, options.key_variable or None, options.requests_per_second
    )
    api = HttpApiClient(
        endpoint, f"{options.log}/answers", options.connections, options.runs_per_wave
    )
    extract = Extract(
        spark, api, Stage.at(spark, options.stage, options.shards), options.log
    )
    if options.resume:
        report = extract.resume_failed()
    else:
        now = to_naive_utc()
        report = extract.run(plan_runs(_get_requested_ranges(spark, options, now), now))

    failed_runs = report.filter(report.outcome != COMPLETE)
    if failed_runs.isEmpty():
        return 0
    failed_runs.select(
        "respondent", "first_day", "last_day", "outcome", "stop_offset"
    ).show(_SHOWN_ROWS)
    return 1


def _get_requested_ranges(
    spark: SparkSession, options: argparse.Namespace, now: datetime
) -> DataFrame:
    if options.missed_in:
        return find_missing_ranges(Warehouse(spark, options.missed_in).facts.read())
    first_day = options.first_day or prior_day(now)
    ranges = [
        (respondent, first_day, options.last_day or first_day)
        for respondent in options.respondents
    ]
    return spark.createDataFrame(
        ranges, "respondent string, start_day date, end_day date"
    )


def _list_files(spark: SparkSession, options: argparse.Namespace) -> None:
    files = list_files(spark, Stage.at(spark, options.stage)).drop("path")
    files.orderBy(files.modified_at.desc()).show(_SHOWN_ROWS, truncate=False)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    _build_warehouse(spark, options).load_new_files(Stage.at(spark, options.stage))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(spark, options)
    print((StrictLoads(warehouse) if options.strict else warehouse).refresh().status)


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    _load(spark, options)
    _refresh(spark, options)


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(spark, options)
    StrictLoads(warehouse).replay(options.loaded_at)
    warehouse.publish_rollup()


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    reload_rewritten_files(
        _build_warehouse(spark, options), Stage.at(spark, options.stage)
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(spark, options)
    warehouse.import_facts(options.paths)
    warehouse.publish_rollup()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    MonthlyExport(spark, options.to).write(
        _build_warehouse(spark, options).facts.read()
    )


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    Archive(spark, options.archive).add_stage(Stage.at(spark, options.stage))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(catalog()[options.name].run(spark, options.data_dir), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    _build_warehouse(spark, options).create_views()
    _write_or_show(spark.sql(options.statement), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(_SHOWN_ROWS)


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    extra_fields = [Field(key, key.replace("-", "_")) for key in options.extra_field]
    return Warehouse(
        spark,
        options.warehouse,
        [*FIELDS, *extra_fields],
        options.grain,
        options.file_lineage,
    )


def _build_parser() -> argparse.ArgumentParser:
    stage_args = argparse.ArgumentParser(add_help=False)
    stage_args.add_argument(
        "--stage", required=True, help="folder or bucket of landed files"
    )
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the raw, fact and rollup tables"
    )
    warehouse_args.add_argument(
        "--grain", choices=["month", "day"], default="month", help="layout of the facts"
    )
    warehouse_args.add_argument(
        "--extra-field",
        action="append",
        default=[],
        help="another key to keep as a text column",
    )
    warehouse_args.add_argument(
        "--file-lineage", action="store_true", help="keep each fact's file name"
    )
    strict_args = argparse.ArgumentParser(add_help=False)
    strict_args.add_argument(
        "--strict", action="store_true", help="reject a whole load for one bad record"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder for the whole result; default: show its first rows"
    )

    parser = argparse.ArgumentParser(prog="gridtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(job=job)
        return subparser

    extract_cmd = add_command(
        "extract", _extract, "fetch pages from the API into the stage", stage_args
    )
    extract_cmd.add_argument("--url", required=True, help="address of the API")
    extract_cmd.add_argument(
        "--log", required=True, help="folder for the tables of runs, pages and answers"
    )
    mode_group = extract_cmd.add_mutually_exclusive_group()
    mode_group.add_argument("--respondents", nargs="+", default=[HOME_RESPONDENT])
    mode_group.add_argument(
        "--missed-in",
        metavar="WAREHOUSE",
        help="fetch every day that its fact table lacks",
    )
    mode_group.add_argument(
        "--resume",
        action="store_true",
        help="restart failed runs and start no new ones",
    )
    extract_cmd.add_argument(
        "--first-day", type=date.fromisoformat, help="default: yesterday in UTC"
    )
    extract_cmd.add_argument(
        "--last-day", type=date.fromisoformat, help="default: the first day"
    )
    extract_cmd.add_argument(
        "--key-variable",
        default=Endpoint.key_variable,
        help="empty if no key is needed",
    )
    extract_cmd.add_argument(
        "--requests-per-second", type=float, default=Endpoint.requests_per_second
    )
    extract_cmd.add_argument(
        "--connections", type=int, default=HttpApiClient.connections
    )
    extract_cmd.add_argument(
        "--runs-per-wave",
        type=int,
        default=HttpApiClient.runs_per_wave,
        help="runs to land at a time",
    )
    extract_cmd.add_argument(
        "--shards",
        type=int,
        default=Stage.shards,
        help="subfolders to spread files over",
    )

    add_command("list", _list_files, "show the newest files in the stage", stage_args)
    add_command(
        "load", _load, "load new files into the raw table", stage_args, warehouse_args
    )
    add_command(
        "refresh",
        _refresh,
        "append new facts and republish the rollup",
        warehouse_args,
        strict_args,
    )
    add_command(
        "daily", _daily, "load, then refresh", stage_args, warehouse_args, strict_args
    )
    replay_cmd = add_command(
        "replay",
        _replay,
        "accept loads that --strict rejected, without their bad records",
        warehouse_args,
    )
    replay_cmd.add_argument(
        "loaded_at",
        type=datetime.fromisoformat,
        nargs="?",
        help="time of one load; default: all",
    )
    add_command(
        "reload",
        _reload,
        "replace what files gave before they were rewritten",
        stage_args,
        warehouse_args,
    )
    import_cmd = add_command(
        "import", _import, "append existing Parquet files of facts", warehouse_args
    )
    import_cmd.add_argument("paths", nargs="+", help="files or folders")
    export_cmd = add_command(
        "export",
        _export,
        "write the facts as one folder per month, with a manifest",
        warehouse_args,
    )
    export_cmd.add_argument("--to", required=True, help="folder of the export")
    archive_cmd = add_command(
        "archive", _archive, "pack new files of the stage into an archive", stage_args
    )
    archive_cmd.add_argument("--archive", required=True, help="folder of the archive")

    add_command("queries", None, "list the named queries")
    query_cmd = add_command(
        "query", _query, "run a named query on a dataset or a warehouse", output_args
    )
    query_cmd.add_argument("name", choices=list(catalog()), metavar="name")
    query_cmd.add_argument(
        "--data-dir", required=True, help="folder of the dataset or the warehouse"
    )
    sql_cmd = add_command(
        "sql",
        _sql,
        "run Spark SQL on the tables of a warehouse",
        warehouse_args,
        output_args,
    )
    sql_cmd.add_argument("statement")
    return parser
