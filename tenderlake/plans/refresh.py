"""Refresh open notices by fetching each one by key.

The daily incremental load fetches only notices published since the previous day. It misses
cancellations and deadline changes on older notices, which are the updates that matter to bidders.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, max_by, when

from tenderlake.arguments import format_as_of, to_naive_utc
from tenderlake.fieldmap import FieldMap
from tenderlake.functions.predicates import is_open
from tenderlake.operators.keys import select_keyed_records
from tenderlake.operators.normalize import fingerprint
from tenderlake.plans.ingest import DEFAULT_FIELD_MAP, IngestReport, load_pages
from tenderlake.schema import DEADLINE, ESTIMATE, KEY, LABEL, STATUS, TEXT
from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.transports import HttpTransport
from tenderlake.sources.versions import VersionedFolder, make_run_tag
from tenderlake.sources.workspace import staged

KEY_PARAMETER = "numeroControle"

# Upper bound for open-ended ranges: sorts after every date string.
_MAX_DATE_SENTINEL = "~"
_REPORT_FIELDS = (DEADLINE, STATUS, TEXT, ESTIMATE, LABEL)


@dataclass(frozen=True)
class Refresh:
    """A persisted refresh report: one row in `notices` per requested notice, and the `load` report.

    Each row has the `requests` count, the `last_url`, the delivered `records` count, the
    `old_deadline` and the current values of selected table fields. Its `outcome` is 'updated',
    'unchanged', 'not_found' or 'failed'.
    """

    notices: DataFrame
    load: IngestReport

    @property
    def failed(self) -> DataFrame:
        """Return the notices whose scan failed. Their table rows are unchanged."""
        return self.notices.filter(col("outcome") == "failed").select(
            KEY, "requests", "last_url"
        )

    @property
    def summary(self) -> DataFrame:
        """Return one row with the notice count per outcome and the `moved_deadlines` count."""
        outcomes = ("updated", "unchanged", "not_found", "failed")
        return self.notices.agg(
            *(count_if(col("outcome") == name).alias(name) for name in outcomes),
            count_if(~col("old_deadline").eqNullSafe(col(DEADLINE))).alias(
                "moved_deadlines"
            ),
        )


def refresh_open_notices(
    transport: HttpTransport,
    table: NoticeTable,
    output: str,
    as_of: datetime | None = None,
    key_parameter: str = KEY_PARAMETER,
    field_map: FieldMap = DEFAULT_FIELD_MAP,
) -> Refresh:
    """Fetch each open notice by key from the transport's endpoint and load the responses.

    Every response is landed first, and the load reads only landed data. Each scan is filtered to
    its requested key, so no row is inserted and no other row changes. A failed scan loads nothing.
    Every call fetches all open notices again; the requests are logged under `output`.
    """
    as_of = to_naive_utc(as_of)
    tag = f"refresh.{make_run_tag(None)}"
    request_logs, scan_reports, refresh_reports = (
        VersionedFolder(table.spark, output, name)
        for name in ("requests", "scans", "refreshed")
    )
    table.widen(field_map.table_schema())
    table.require_unique_keys()
    open_notices = table.closing_between(
        format_as_of(as_of), _MAX_DATE_SENTINEL
    ).filter(is_open(as_of))
    previous_state = select_keyed_records(
        open_notices, col(DEADLINE).alias("old_deadline"), fingerprint().alias("was")
    )
    with staged(
        transport.scans_for_each(previous_state, KEY, key_parameter)
    ) as requested_scans:
        with transport.responses(requested_scans) as (responses, _):
            landed_pages = transport.landing.land(responses)
            requests = request_logs.save(responses.drop("body"), tag)
        load_report = load_pages(
            landed_pages, table, scan_reports, tag, field_map, asked=requested_scans
        )
        return Refresh(
            refresh_reports.save(
                _build_report(requested_scans, requests, load_report, table), tag
            ),
            load_report,
        )


def _build_report(
    requested_scans: DataFrame,
    requests: DataFrame,
    load_report: IngestReport,
    table: NoticeTable,
) -> DataFrame:
    request_stats = requests.groupBy("scan_id").agg(
        count("*").alias("requests"), max_by("url", "page_id").alias("last_url")
    )
    scans = load_report.scans.select(
        "scan_id", "failure", col("transformed").alias("records")
    )
    current_state = table.look_up(requested_scans).select(
        KEY, fingerprint().alias("is"), *_REPORT_FIELDS
    )
    outcome = (
        when(col("failure").isNotNull(), "failed")
        .when(col("records") == 0, "not_found")
        .when(col("was") == col("is"), "unchanged")
        .otherwise("updated")
        .alias("outcome")
    )
    joined = (
        requested_scans.join(request_stats, "scan_id")
        .join(scans, "scan_id")
        .join(current_state, KEY)
    )
    return joined.select(
        KEY, "requests", "last_url", "records", outcome, "old_deadline", *_REPORT_FIELDS
    )
