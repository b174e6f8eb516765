"""Command-line interface. Run `python -m tenderlake COMMAND --help` for details on each job."""

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tenderlake import queries
from tenderlake.arguments import (
    DEFAULT_ALERT_DAYS,
    DEFAULT_CALLS_PER_SECOND,
    DEFAULT_LABEL_LIMIT,
    DEFAULT_MODALITY,
    Request,
)
from tenderlake.fieldmap import FieldMap
from tenderlake.models.hosted import hosted_model
from tenderlake.models.labeller import Labeller
from tenderlake.models.recorded import RecordedModel
from tenderlake.operators.normalize import flatten
from tenderlake.plans.alerts import Alerts, find_stored_alerts
from tenderlake.plans.categorize import categorize, work_off_backlog
from tenderlake.plans.comparison import compare_stored_days
from tenderlake.plans.daily import run_daily
from tenderlake.plans.extract import extract
from tenderlake.plans.ingest import IngestReport, backfill, ingest
from tenderlake.plans.ledger import FailureLedger
from tenderlake.plans.refresh import KEY_PARAMETER, refresh_open_notices
from tenderlake.plans.repair import deduplicate_keys
from tenderlake.plans.takeover import import_dump
from tenderlake.schema import API_PAGES, KEY, MODEL_REPLIES, STORED_NOTICES
from tenderlake.sources import paging, web
from tenderlake.sources.documents import export_documents
from tenderlake.sources.dumps import DumpMap
from tenderlake.sources.landing import PageLanding
from tenderlake.sources.tables import ROWS_PER_FILE, NoticeTable
from tenderlake.sources.transports import HttpTransport, RecordedTransport, Transport
from tenderlake.sources.versions import VersionedFolder
from tenderlake.streaming.ingest import DELIVERIES_PER_BATCH, ingest_stream

MODEL_KEY_ENV_VAR = "TENDERLAKE_MODEL_KEY"

# Only the first rows are printed. Jobs write the full result to their output directory.
MAX_DISPLAY_ROWS = 20

# A job that returns rows under this title exits with status 1.
FAILED_SCANS = "failed scans"

Options = argparse.Namespace
Results = dict[str, DataFrame]


def _read_seed(spark: SparkSession, options: Options) -> DataFrame:
    return spark.read.load(
        options.seed, options.seed_format, STORED_NOTICES, mode="FAILFAST"
    )


def _table(
    spark: SparkSession, options: Options, must_exist: bool = False
) -> NoticeTable:
    seed_df = _read_seed(spark, options) if options.seed else None
    table = NoticeTable(spark, options.table, seed_df, options.rows_per_file)
    if must_exist and not options.seed:
        table.commits.require()
    return table


def _read_recorded_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(API_PAGES).parquet(path, recursiveFileLookup=True)


def _build_http_transport(spark: SparkSession, options: Options) -> HttpTransport:
    parameters = {}
    for name, separator, value in (pair.partition("=") for pair in options.param):
        if not name or not separator:
            raise ValueError("a request parameter is written as NAME=VALUE")
        parameters.setdefault(name, []).append(value)
    return HttpTransport(
        options.api_url,
        PageLanding(spark, options.pages),
        options.endpoint,
        parameters,
        options.timeout,
        retry_delay=options.retry_delay,
        read_ahead=options.read_ahead,
    )


def _build_transport(spark: SparkSession, options: Options) -> Transport:
    if options.api_url:
        return _build_http_transport(spark, options)
    return RecordedTransport(_read_recorded_pages(spark, options.pages))


def _build_labeller(spark: SparkSession, options: Options) -> Labeller:
    if options.replies:
        return Labeller(
            RecordedModel(spark.read.schema(MODEL_REPLIES).parquet(options.replies))
        )
    api_key = os.environ.get(MODEL_KEY_ENV_VAR)
    return Labeller(
        hosted_model(options.model_url, api_key, calls_per_second=options.rate)
    )


def _build_request(options: Options) -> Request:
    if options.no_defaults:
        return Request(options.start, options.end, tuple(options.modality))
    return Request.daily(
        options.as_of, options.start, options.end, _get_modalities(options)
    )


def _get_modalities(options: Options) -> tuple[int, ...]:
    return tuple(options.modality) or (DEFAULT_MODALITY,)


def _get_field_map_overrides(options: Options) -> dict:
    overrides = (
        json.loads(options.field_map.read_text("utf-8")) if options.field_map else {}
    )
    if not isinstance(overrides, dict):
        raise ValueError("a field map must be a JSON object")
    return overrides


def _build_field_map(options: Options) -> FieldMap:
    return FieldMap.with_changes(_get_field_map_overrides(options))


def _build_failure_ledger(
    spark: SparkSession, options: Options
) -> FailureLedger | None:
    return FailureLedger(spark, options.ledger) if options.ledger else None


def _get_warnings(report: IngestReport) -> Results:
    return {FAILED_SCANS: report.failed_scans, "gaps": report.gaps}


def _daily(spark: SparkSession, options: Options) -> Results:
    """Ingest a window, then alert, compare and label."""
    report = run_daily(
        _build_transport(spark, options),
        _table(spark, options),
        _build_labeller(spark, options),
        options.output,
        as_of=options.as_of,
        start=options.start,
        end=options.end,
        modality=_get_modalities(options),
        alert_days=options.days,
        limit=options.limit,
        run=options.run,
        field_map=_build_field_map(options),
        ledger=_build_failure_ledger(spark, options),
    )
    return _get_warnings(report.load) | {"summary": report.summary}


def _extract(spark: SparkSession, options: Options) -> Results:
    """Fetch pages from any endpoint into the landing zone and log every request."""
    transport = _build_http_transport(spark, options)
    request = _build_request(options)
    run_name = options.run and f"{options.run}_{request.name}"
    extraction = extract(transport, transport.scans(request), options.output, run_name)
    status_counts_df = extraction.requests.groupBy("http_status").count()
    return {FAILED_SCANS: extraction.failed_scans, "requests": status_counts_df}


def _repair(spark: SparkSession, options: Options) -> Results:
    """Build the table from --seed. Keep the highest store_id per key and quarantine the rest."""
    if not options.seed:
        raise ValueError("name the notices to repair with --seed")
    report = deduplicate_keys(
        _read_seed(spark, options), _table(spark, options), options.output
    )
    return {"summary": report.summary}


def _takeover(spark: SparkSession, options: Options) -> Results:
    """Build the table from a document store dump. Quarantine malformed lines and duplicate keys."""
    dump_map = DumpMap.with_changes(
        _get_field_map_overrides(options), options.newest_by
    )
    report = import_dump(options.dump, _table(spark, options), options.output, dump_map)
    error_counts_df = report.unreadable.groupBy("problem").count()
    return {"unreadable lines": error_counts_df, "summary": report.summary}


def _refresh(spark: SparkSession, options: Options) -> Results:
    """Fetch every open notice by key from --endpoint and load the changes."""
    transport = _build_http_transport(spark, options)
    table = _table(spark, options, must_exist=True)
    report = refresh_open_notices(
        transport,
        table,
        options.output,
        options.as_of,
        options.key_param,
        _build_field_map(options),
    )
    return {FAILED_SCANS: report.failed, "summary": report.summary}


def _look_up(spark: SparkSession, options: Options) -> Results:
    """Show the stored notices with the given keys."""
    keys_df = spark.range(1).select(explode(lit(options.key)).alias(KEY))
    return {"found": flatten(_table(spark, options, must_exist=True).look_up(keys_df))}


def _compact(spark: SparkSession, options: Options) -> Results:
    """Compact the small files left in the notice table by incremental loads."""
    print(f"{_table(spark, options, must_exist=True).compact()} files merged")
    return {}


def _ingest(spark: SparkSession, options: Options) -> Results:
    """Load one publication window into the notice table."""
    transport = _build_transport(spark, options)
    table = _table(spark, options)
    request = _build_request(options)
    field_map = _build_field_map(options)
    report = ingest(transport, request, table, options.output, options.run, field_map)
    return _get_warnings(report) | {"summary": report.counts()}


def _dry_run(spark: SparkSession, options: Options) -> Results:
    """Fetch one publication window and count the records that would be loaded."""
    report = ingest(
        _build_transport(spark, options),
        _build_request(options),
        field_map=_build_field_map(options),
    )
    return _get_warnings(report) | {"summary": report.counts()}


def _backfill(spark: SparkSession, options: Options) -> Results:
    """Replay all landed runs into the notice table, resuming if previously interrupted."""
    pages_df = _read_recorded_pages(spark, options.pages)
    table = _table(spark, options)
    report_df = backfill(
        pages_df, table, options.output, field_map=_build_field_map(options)
    )
    failed_df = report_df.filter("failed_scans > 0").select("run_id", "failed_scans")
    return {
        FAILED_SCANS: failed_df,
        "latest runs": report_df.orderBy("run_id", ascending=False),
    }


def _follow(spark: SparkSession, options: Options) -> Results:
    """Stream the pages landed since the last run into the notice table."""
    landing = PageLanding(spark, options.pages)
    table = _table(spark, options)
    job = ingest_stream(
        landing, table, options.output, _build_field_map(options), options.deliveries
    )
    reports = VersionedFolder(spark, options.output, "scans")
    prior_version_count = len(reports.versions())
    results = {"notices": job.catch_up().groupBy().count()}
    if paths := [version.path for version in reports.versions()[prior_version_count:]]:
        results |= _get_warnings(IngestReport(spark.read.parquet(*paths)))
    return results


def _alerts(spark: SparkSession, options: Options) -> Results:
    """Write the notices with upcoming proposal deadlines, earliest first."""
    table = _table(spark, options, must_exist=True)
    ranked_df = find_stored_alerts(table, options.as_of, options.days).ranked
    saved_df = VersionedFolder(spark, options.output, "alerts").save(ranked_df)
    return {
        "soonest": Alerts(saved_df.orderBy("alert_rank")).lines,
        "summary": Alerts(saved_df).summary,
    }


def _compare(spark: SparkSession, options: Options) -> Results:
    """Compare today's publications with yesterday's."""
    comparison = compare_stored_days(
        _table(spark, options, must_exist=True), options.as_of
    )
    return {
        "new today": comparison.sample.select("display_line"),
        "summary": comparison.counts,
    }


def _categorize(spark: SparkSession, options: Options) -> Results:
    """Label one batch of pending notices."""
    labeller = _build_labeller(spark, options)
    table = _table(spark, options, must_exist=True)
    ledger = _build_failure_ledger(spark, options)
    report = categorize(
        table,
        labeller,
        options.output,
        options.limit,
        options.run,
        ledger,
        options.as_of,
    )
    return {"failures": report.failures, "summary": report.summary}


def _backlog(spark: SparkSession, options: Options) -> Results:
    """Label all pending notices with retries, checkpointing responses every --limit notices."""
    labeller = _build_labeller(spark, options)
    table = _table(spark, options, must_exist=True)
    report = work_off_backlog(
        table, labeller, options.output, options.limit, options.run
    )
    return {"set aside": report.failures, "summary": report.summary}


def _export(spark: SparkSession, options: Options) -> Results:
    """Export the notice table as JSON documents partitioned by month."""
    print(
        export_documents(_table(spark, options, must_exist=True).read(), options.output)
    )
    return {}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in `tenderlake.queries`, keyed by function name."""
    named_queries = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name not in ("setup", "sql_parts"):
            module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    named_queries[name] = function
    return named_queries


def _query(spark: SparkSession, options: Options) -> Results:
    """Run a predefined query on a directory of input tables and write its result."""
    result_df = get_named_queries()[options.name](spark, options.data)
    return {
        options.name: VersionedFolder(spark, options.output, options.name).save(
            result_df
        )
    }


def _format_query_help() -> str:
    entries = (
        f"  {name}\n    {query.__doc__}"
        for name, query in sorted(get_named_queries().items())
    )
    return "\n".join(["queries:", *entries])


def _build_option_groups() -> dict[str, argparse.ArgumentParser]:
    names = {
        name for _, group_names in _COMMANDS.values() for name in group_names.split()
    }
    groups = {name: argparse.ArgumentParser(add_help=False) for name in names}
    add = {name: group.add_argument for name, group in groups.items()}

    add["table"]("--table", required=True, help="folder of the notice table")
    add["table"]("--seed", help="existing notices that a new table starts from")
    add["table"]("--seed-format", choices=["parquet", "json"], default="parquet")
    add["table"](
        "--rows-per-file", type=int, default=ROWS_PER_FILE, help="bounds each rewrite"
    )
    add["dump"]("--dump", required=True, help="file or folder of JSON lines")
    add["dump"](
        "--newest-by",
        help="field that tells a key's newest document (default: its _id)",
    )
    add["keys"]("key", nargs="+", help="a notice's numero_controle")
    add["pages"](
        "--pages", required=True, help="folder where pages land, or have landed"
    )
    add["batch"](
        "--deliveries",
        type=int,
        default=DELIVERIES_PER_BATCH,
        help="how many per batch",
    )
    add["api"](
        "--api-url", help="base address of the live API; without it --pages is replayed"
    )
    add["api"](
        "--param", action="append", default=[], help="request parameter, NAME=VALUE"
    )
    add["api"](
        "--timeout", type=float, default=web.DEFAULT_TIMEOUT, help="seconds per request"
    )
    add["api"]("--retry-delay", type=float, default=paging.DEFAULT_RETRY_DELAY)
    add["api"](
        "--read-ahead", action="store_true", help="request a scan's pages side by side"
    )
    add["by_key"](
        "--endpoint", required=True, help="path of the endpoint for one notice"
    )
    add["by_key"](
        "--key-param", default=KEY_PARAMETER, help="request parameter for the key"
    )
    add["window"](
        "--endpoint", default=paging.ENDPOINT, help="path of the paged endpoint"
    )
    add["window"](
        "--start", help="first publication day, yyyyMMdd (default: yesterday)"
    )
    add["window"]("--end", help="last publication day, yyyyMMdd (default: today)")
    add["window"](
        "--modality", type=int, nargs="+", default=[], help="methods (default: 1)"
    )
    add["bare"](
        "--no-defaults", action="store_true", help="add no window or method of its own"
    )
    add["fields"](
        "--field-map", type=Path, help="JSON file of renamed and added source fields"
    )
    add["clock"](
        "--as-of", type=datetime.fromisoformat, help="the job's now (default: UTC now)"
    )
    add["days"](
        "--days", type=int, default=DEFAULT_ALERT_DAYS, help="how far ahead to alert"
    )
    model_group = groups["model"].add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--model-url", help=f"hosted model; its key is in ${MODEL_KEY_ENV_VAR}"
    )
    model_group.add_argument("--replies", help="Parquet log of model calls to replay")
    add["model"](
        "--rate", type=float, default=DEFAULT_CALLS_PER_SECOND, help="calls per second"
    )
    add["model"](
        "--limit", type=int, default=DEFAULT_LABEL_LIMIT, help="batch size; 0 means all"
    )
    add["ledger"](
        "--ledger",
        help="folder of the failure ledger; failed notices then have to wait",
    )
    add["run"]("--run", help="name of the run; start the same name again to resume it")
    add["output"]("--output", required=True, help="folder for results and reports")
    add["query"](
        "name", choices=sorted(get_named_queries()), metavar="NAME", help="see below"
    )
    add["query"]("--data", required=True, help="folder of input tables")
    return groups


_COMMANDS = {
    "daily": (
        _daily,
        "table pages api window fields clock days model ledger run output",
    ),
    "extract": (_extract, "pages api window bare clock run output"),
    "repair": (_repair, "table output"),
    "takeover": (_takeover, "table dump fields output"),
    "ingest": (_ingest, "table pages api window bare fields clock run output"),
    "dry-run": (_dry_run, "pages api window bare fields clock"),
    "refresh": (_refresh, "table pages api by_key fields clock output"),
    "backfill": (_backfill, "table pages fields output"),
    "follow": (_follow, "table pages batch fields output"),
    "look-up": (_look_up, "table keys"),
    "compact": (_compact, "table"),
    "alerts": (_alerts, "table clock days output"),
    "compare": (_compare, "table clock"),
    "categorize": (_categorize, "table model ledger clock run output"),
    "backlog": (_backlog, "table model run output"),
    "export": (_export, "table output"),
    "query": (_query, "query output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tenderlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    groups = _build_option_groups()
    for name, (job, group_names) in _COMMANDS.items():
        parents = [groups[group] for group in group_names.split()]
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=job.__doc__,
            description=job.__doc__,
            epilog=_format_query_help() if job is _query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of each result. Exit with status 1 if a scan failed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("tenderlake").getOrCreate()
    try:
        results = options.job(spark, options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"tenderlake: {error}\n")
    for title, df in results.items():
        print(title)
        df.show(MAX_DISPLAY_ROWS, truncate=120, vertical=title in ("summary", "found"))
    if FAILED_SCANS in results and not results[FAILED_SCANS].isEmpty():
        parser.exit(1, "tenderlake: some scans failed and delivered nothing\n")
