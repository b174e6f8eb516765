"""Load the notice table from API pages, landed raw records and historical runs."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import LongType, VariantType

from tenderlake.arguments import Request, validate_count
from tenderlake.fieldmap import FieldMap, build_nested_schema
from tenderlake.functions.dates import timestamp_literal
from tenderlake.functions.numbers import total
from tenderlake.operators.bulk import merging
from tenderlake.operators.joins import cross_join_summaries
from tenderlake.operators.keys import NULL_SAFE_KEY, with_null_safe_key
from tenderlake.operators.merge import (
    get_latest_positions,
    upsert_raw_records,
    get_unmapped_paths,
    with_preserved_values,
)
from tenderlake.operators.normalize import mapped, mapped_columns, source_presence_flags
from tenderlake.operators.pages import (
    PAGE_ARRIVAL_ORDER,
    PAGE_ID_COLUMNS,
    decode_pages,
    explode_elements,
)
from tenderlake.operators.scans import (
    filter_delivered,
    scan_outcomes,
    walk_validated_pages,
)
from tenderlake.schema import KEY, Field, build_struct
from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.transports import Transport
from tenderlake.sources.versions import VersionedFolder, digest, make_run_tag
from tenderlake.sources.workspace import materialize, staging

log = logging.getLogger(__name__)

DEFAULT_FIELD_MAP = FieldMap()

_BACKFILL_TAG_PREFIX = "backfilled_to_"
_LOAD_REPORT_SCHEMA = build_struct(
    run_id=LongType(),
    failed_scans=LongType(),
    processed_records_count=LongType(),
    inserted_keys=LongType(),
    updated_keys=LongType(),
    table_rows=LongType(),
)


@dataclass(frozen=True)
class IngestReport:
    """Ingestion metrics. `scans` has one row per scan; record counts include duplicates.

    `commit` is the tag of the run's last table commit, or None for a dry run.
    """

    scans: DataFrame
    commit: str | None = None

    @property
    def gaps(self) -> DataFrame:
        """Return one row of schema drift indicators that suggest renamed source fields.

        `keyless_records` counts records delivered with a null key, which are treated as one notice.
        `unseen_paths` lists paths absent from every delivered record; a null counts as present.
        """
        non_empty_scans = self.scans.filter(col("records") > 0)
        missing_path_counts = (
            non_empty_scans.select(explode("unseen_paths").alias("path"))
            .groupBy("path")
            .count()
        )
        summary = cross_join_summaries(
            non_empty_scans.agg(
                total("keyless").alias("keyless_records"), count("*").alias("scans")
            ),
            missing_path_counts.agg(
                sort_array(collect_list(struct("path", "count"))).alias("lacking")
            ),
        )
        missing_in_all_scans = F.filter(
            "lacking", lambda path: path["count"] == col("scans")
        )
        return summary.select(
            "keyless_records", missing_in_all_scans["path"].alias("unseen_paths")
        )

    @property
    def failed_scans(self) -> DataFrame:
        """Return the failed scans with their failure details."""
        return self.scans.filter(_is_failed_scan()).select(
            "scan_id",
            "run_id",
            "data_inicial",
            "data_final",
            "modalidade",
            "attempts",
            "failure",
            "failed_page",
            "failed_status",
        )

    def counts(self, *by: str) -> DataFrame:
        """Count scans and records, overall or per group. A dry run has no processed count."""
        counts = self.scans.groupBy(*by).agg(
            count("*").alias("scans"),
            count_if(_is_failed_scan()).alias("failed_scans"),
            total("records").alias("raw_records_count"),
            total("transformed").alias("transformed_records_count"),
        )
        if self.commit is None:
            return counts
        return counts.withColumn(
            "processed_records_count", col("transformed_records_count")
        )


@dataclass(frozen=True)
class Batch:
    """Landed `responses`, their decoded `pages`, and the pagination results (`walk`).

    `arrivals` holds the key and position of each delivered record. `valueless` lists the fields
    that are null or missing in all of those records.
    """

    responses: DataFrame
    pages: DataFrame
    walk: DataFrame
    arrivals: DataFrame
    field_map: FieldMap
    valueless: list[Field]

    @property
    def scans(self) -> DataFrame:
        """Return each scan's outcome with its `transformed` and `keyless` record counts."""
        record_counts = self.arrivals.groupBy("scan_id").agg(
            count("*").alias("transformed"),
            count_if(col(KEY).isNull()).alias("keyless"),
        )
        scans = scan_outcomes(self.walk).join(record_counts, "scan_id", "left")
        return scans.fillna({"transformed": 0, "keyless": 0})

    def report(self) -> DataFrame:
        """Return `scans` with the batch-level `unseen_paths` added to every row."""
        paths = sorted({field.json_path for field in self._unseen_fields()})
        return self.scans.withColumn("unseen_paths", lit(paths).cast("array<string>"))

    def new_rows(self, stored: DataFrame) -> DataFrame:
        """Build the row to upsert for each delivered key, with its `deliveries` count.

        Deduplication uses only keys and positions, so full records are shuffled at most once.
        """
        position_cols = [*PAGE_ARRIVAL_ORDER, "page_row"]
        preserved_paths = get_unmapped_paths(stored, self.field_map.table_schema())
        latest_positions = get_latest_positions(
            stored, self.arrivals, position_cols, preserved_paths
        )
        latest_records = explode_elements(self.pages, "page_row").join(
            latest_positions, position_cols
        )
        return with_preserved_values(
            latest_records, mapped_columns(self.field_map), preserved_paths
        )

    def _unseen_fields(self) -> list[Field]:
        """Return the fields absent from every delivered record; a null counts as present.

        Decoding cannot distinguish null from missing, so the raw bodies are searched for the
        `valueless` fields. Each search stops at the first record that contains any of them.
        """
        missing_fields = self.valueless
        while missing_fields:
            paths = {field.json_path.partition("[]")[0] for field in missing_fields}
            schema = build_nested_schema(
                (path, VariantType()) for path in sorted(paths)
            )
            records = explode_outer(from_json("body", "data array<string>")["data"])
            # The explode prevents Spark from re-parsing the record for every field access.
            parsed = explode(array(from_json("col", schema))).alias("element")
            matching_records = (
                self.responses.select(*PAGE_ID_COLUMNS, records)
                .select(*PAGE_ID_COLUMNS, parsed)
                .select(
                    *PAGE_ID_COLUMNS,
                    source_presence_flags(missing_fields).alias("sent"),
                )
                .filter(array_contains("sent", True))
            )
            first_match = filter_delivered(matching_records, self.walk).first()
            if first_match is None:
                break
            missing_fields = [
                field
                for field, is_present in zip(missing_fields, first_match.sent)
                if not is_present
            ]
        return missing_fields


@contextmanager
def decoded_batch(
    pages: DataFrame,
    field_map: FieldMap = DEFAULT_FIELD_MAP,
    asked: DataFrame | None = None,
) -> Iterator[Batch]:
    """Yield the pages as a `Batch` valid within the context. Decoding does not shuffle bodies.

    If given, `asked` maps each `scan_id` to its requested key; other records are filtered out.
    """
    fields = field_map.fields
    observation = Observation()
    key = next(mapped(field) for field in fields if field.path == KEY).alias(KEY)
    position_cols = [*PAGE_ID_COLUMNS, "page_row", "page_position"]
    presence_aggs_sql = ", ".join(f"max(sent[{index}])" for index in range(len(fields)))
    with staging() as stage:
        decoded = decode_pages(pages, field_map.json_schema())
        decoded = stage(decoded.withColumn("page_row", monotonically_increasing_id()))
        pagination = stage(walk_validated_pages(decoded))
        records = explode_elements(decoded, "page_row").withColumn(
            "sent", source_presence_flags(fields)
        )
        records = filter_delivered(
            records.select(*position_cols, key, "sent"), pagination
        )
        if asked is not None:
            records = records.join(asked, ["scan_id", KEY], "left_semi")
        records = records.observe(
            observation, expr(f"array({presence_aggs_sql})").alias("has_value")
        )
        arrivals = stage(records.select(*position_cols, KEY))
        all_null_fields = [
            field
            for field, has_value in zip(fields, observation.get["has_value"])
            if has_value is False
        ]
        yield Batch(pages, decoded, pagination, arrivals, field_map, all_null_fields)


def ingest(
    transport: Transport,
    request: Request,
    table: NoticeTable | None = None,
    output: str | None = None,
    run: str | None = None,
    field_map: FieldMap = DEFAULT_FIELD_MAP,
) -> IngestReport:
    """Fetch a request, normalise its records and atomically upsert them into the table.

    Without a table, this is a dry run that only reports counts. Otherwise, the scan report is
    written under `output`, and any new fields in `field_map` are added to the table schema. A
    failed scan loads nothing and does not stop the others.

    Rerunning the same `run` fetches only this request's failed scans. If the field map or the
    transport's address has changed since the last load, everything is fetched and reloaded.
    """
    if table is None:
        with decoded_batch(transport.fetch(request), field_map) as batch:
            return IngestReport(materialize(batch.report()))
    tag_prefix = f"{make_run_tag(run)}_{request.name}.load"
    config_hash = digest(transport.address, field_map)
    reports = VersionedFolder(table.spark, output, "scans")
    table.widen(field_map.table_schema())
    table.require_unique_keys()
    load_tags = [
        tag
        for tag in table.runs()
        if re.fullmatch(rf"{re.escape(tag_prefix)}\d+\.\w+", tag)
    ]
    tag = f"{tag_prefix}{len(load_tags) + 1}.{config_hash}"
    if not load_tags or not load_tags[-1].endswith(config_hash):
        return load_pages(transport.fetch(request), table, reports, tag, field_map)
    previous_report = IngestReport(reports.read(load_tags[-1]), load_tags[-1])
    if previous_report.failed_scans.isEmpty():
        return previous_report
    pages = transport.fetch(request, previous_report.scans.filter(~_is_failed_scan()))
    return load_pages(pages, table, reports, tag, field_map, previous_report)


def load_pages(
    pages: DataFrame,
    table: NoticeTable,
    reports: VersionedFolder,
    tag: str,
    field_map: FieldMap = DEFAULT_FIELD_MAP,
    previous_report: IngestReport | None = None,
    asked: DataFrame | None = None,
) -> IngestReport:
    """Write a scan report for `pages`, then upsert their records into a table with unique keys.

    When retrying the failed scans of `previous_report`, the new report covers both loads, and the
    table is committed to only if the retry delivers something. See `decoded_batch` for `asked`.
    Metrics for load warnings are collected while the report is written.
    """
    observation = Observation()
    with decoded_batch(pages, field_map, asked) as batch:
        scans, commit = batch.report(), tag
        if previous_report is not None:
            scans = scans.unionByName(previous_report.scans.filter(~_is_failed_scan()))
            commit = (
                previous_report.commit if batch.walk.filter("used").isEmpty() else tag
            )
        scans = scans.observe(
            observation,
            count(when(_is_failed_scan(), 1)).alias("failed"),
            total("keyless").alias("keyless"),
            collect_set(when(col("records") > 0, col("unseen_paths"))).alias("unseen"),
        )
        report = IngestReport(reports.save(scans, commit), commit)
        if commit == tag:
            table.update(batch.arrivals, batch.new_rows, tag, unique=True)
    _log_load_warnings(reports, **observation.get)
    return report


def _log_load_warnings(
    reports: VersionedFolder, failed: int, keyless: int, unseen: list[list[str]]
) -> None:
    if failed:
        log.warning(
            "%d scans failed and were not loaded; see %s", failed, reports.folder.path
        )
    if keyless:
        log.warning("%d records had no key and count as one notice", keyless)
    if unseen and (paths := set.intersection(*map(set, unseen))):
        log.warning("no record had %s; check the field map", ", ".join(sorted(paths)))


def merge_records(
    raw: DataFrame, table: NoticeTable, run: str | None = None
) -> DataFrame:
    """Upsert a large batch of raw records and return the table with each row's `merge_action`.

    A large batch affects much of the table, so the table is fully rewritten.
    """
    tag = make_run_tag(run)
    table.require_unique_keys()
    if raw.isEmpty():
        return upsert_raw_records(table.read(), raw.limit(0))
    with merging(table.read(), raw) as (keys, merge):
        return table.rewrite(
            keys, merge, {"merge_action": lit("untouched")}, tag, unique=True
        )


def restore(
    snapshot: DataFrame, raw: DataFrame, restore_point: datetime, table: NoticeTable
) -> DataFrame:
    """Rebuild the table from a snapshot and the raw records received up to `restore_point`.

    Replaces the current contents and returns the table with each row's source `record_id`.
    """
    table.require_unique_keys(snapshot)
    received = raw.filter(col("received_at") <= timestamp_literal(restore_point))
    with merging(snapshot, received) as (_, merge):
        return table.replace(merge(snapshot), unique=True)


def backfill(
    pages: DataFrame,
    table: NoticeTable,
    output: str,
    runs_per_commit: int = 100,
    field_map: FieldMap = DEFAULT_FIELD_MAP,
) -> DataFrame:
    """Load all landed runs as if applied sequentially, and return a load report per run.

    Runs are merged in batches. Each commit is tagged with its last run ID, so the table's history
    serves as the checkpoint for resuming. Only the reports of committed batches are returned.
    """
    validate_count("runs_per_commit", runs_per_commit, at_least=1)
    reports = VersionedFolder(table.spark, output, "load_report")
    table.widen(field_map.table_schema())
    table.require_unique_keys()
    while True:
        committed_tags = [
            run for run in table.runs() if run.startswith(_BACKFILL_TAG_PREFIX)
        ]
        remaining_pages = pages
        if committed_tags:
            remaining_pages = pages.filter(
                col("run_id")
                > int(committed_tags[-1].removeprefix(_BACKFILL_TAG_PREFIX))
            )
        next_runs = (
            remaining_pages.select("run_id")
            .distinct()
            .orderBy("run_id")
            .take(runs_per_commit)
        )
        if not next_runs:
            return reports.read_versions(
                map(reports.require, committed_tags), _LOAD_REPORT_SCHEMA
            )
        last_run_id = next_runs[-1].run_id
        tag = f"{_BACKFILL_TAG_PREFIX}{last_run_id}"
        with decoded_batch(
            remaining_pages.filter(col("run_id") <= last_run_id), field_map
        ) as batch:
            stored = table.read()
            reports.save(
                _build_load_report(
                    IngestReport(batch.scans, tag), batch.arrivals, stored
                ),
                tag,
            )
            table.update(batch.arrivals, batch.new_rows, tag, unique=True)


def _is_failed_scan() -> Column:
    return col("outcome") == "failed"


def _build_load_report(
    report: IngestReport, arrivals: DataFrame, stored: DataFrame
) -> DataFrame:
    run_keys = with_null_safe_key(arrivals).select("run_id", NULL_SAFE_KEY).distinct()
    key_counts = run_keys.groupBy("run_id").agg(count("*").alias("keys"))
    insert_counts = (
        run_keys.groupBy(NULL_SAFE_KEY)
        .agg(F.min("run_id").alias("run_id"))
        .join(with_null_safe_key(stored), NULL_SAFE_KEY, "left_anti")
        .groupBy("run_id")
        .agg(count("*").alias("inserted_keys"))
    )
    # The unpartitioned window is safe: it has one row per run, at most `runs_per_commit` rows.
    cumulative_inserts = F.sum("inserted_keys").over(Window.orderBy("run_id"))
    return (
        report.counts("run_id")
        .join(key_counts, "run_id", "left")
        .join(insert_counts, "run_id", "left")
        .fillna(0)
        .withColumns(
            {
                "updated_keys": col("keys") - col("inserted_keys"),
                "table_rows": cumulative_inserts + stored.count(),
            }
        )
        .select(*_LOAD_REPORT_SCHEMA.names)
    )
