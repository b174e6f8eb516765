"""Daily pipeline: ingestion, alerts, day-over-day comparison and labelling for one table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tenderlake.arguments import (
    DEFAULT_ALERT_DAYS,
    DEFAULT_LABEL_LIMIT,
    DEFAULT_MODALITY,
    Request,
    validate_count,
    to_naive_utc,
)
from tenderlake.fieldmap import FieldMap
from tenderlake.models.labeller import Labeller, require_labeller
from tenderlake.operators.joins import cross_join_summaries
from tenderlake.plans.alerts import Alerts, find_stored_alerts
from tenderlake.plans.categorize import Labelling, categorize
from tenderlake.plans.comparison import compare_stored_days
from tenderlake.plans.ingest import DEFAULT_FIELD_MAP, IngestReport, ingest
from tenderlake.plans.ledger import FailureLedger
from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.transports import Transport
from tenderlake.sources.versions import VersionedFolder


@dataclass(frozen=True)
class DailyReport:
    """Results of the four stages. Each DataFrame reads its stage's persisted output."""

    request: Request
    load: IngestReport
    alerts: DataFrame
    day_counts: DataFrame
    new_notices: DataFrame
    labelling: Labelling

    @property
    def stage_counts(self) -> dict[str, DataFrame]:
        """Single-row counts for each stage, keyed by the stage's reporting name."""
        return {
            "etl": self.load.counts().drop("scans", "failed_scans"),
            "alertas_prazo": Alerts(self.alerts).summary,
            "comparacao_temporal": self.day_counts,
            "categorizacao_mei": self.labelling.summary,
        }

    @property
    def summary(self) -> DataFrame:
        """A single row with the date window (`periodo`) and all stage counts."""
        counts = cross_join_summaries(*self.stage_counts.values())
        return counts.select(lit(self.request.period).alias("periodo"), "*")


def run_daily(
    transport: Transport,
    table: NoticeTable,
    labeller: Labeller,
    output: str,
    *,
    as_of: datetime | None = None,
    start: str | None = None,
    end: str | None = None,
    modality: int | tuple[int, ...] = DEFAULT_MODALITY,
    alert_days: int = DEFAULT_ALERT_DAYS,
    limit: int = DEFAULT_LABEL_LIMIT,
    run: str | None = None,
    field_map: FieldMap = DEFAULT_FIELD_MAP,
    ledger: FailureLedger | None = None,
) -> DailyReport:
    """Ingest a date window (default: yesterday through today), then alert, compare and label.

    All arguments are validated before anything is written. The load and the labels are committed
    separately, so a labelling failure does not roll back the load.

    The run name defaults to the `as_of` timestamp. A rerun retries the failed scans, or all scans
    if the field map or transport address has changed. Downstream outputs are keyed by the load
    commit and the stage's arguments, so a stage is skipped only if both are unchanged.

    With a `ledger`, notices that previously failed labelling are deprioritised.
    """
    as_of = to_naive_utc(as_of)
    request = Request.daily(as_of, start, end, modality)
    validate_count("alert_days", alert_days)
    validate_count("limit", limit)
    require_labeller(labeller)
    timestamp = f"{as_of:%Y%m%dT%H%M%S}"
    load = ingest(transport, request, table, output, run or timestamp, field_map)

    def run_stage(
        name: str, args_tag: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        folder = VersionedFolder(table.spark, output, name)
        return folder.save_once(build, f"{load.commit}.{args_tag}")

    deadline_alerts = find_stored_alerts(table, as_of, alert_days)
    alerts = run_stage(
        "alerts", f"{timestamp}.{alert_days}days", lambda: deadline_alerts.ranked
    )
    comparison = compare_stored_days(table, as_of)
    day_counts = run_stage("day_counts", f"{as_of:%Y%m%d}", lambda: comparison.counts)
    new_notices = run_stage("new_notices", f"{as_of:%Y%m%d}", lambda: comparison.sample)
    labelling = categorize(table, labeller, output, limit, load.commit, ledger, as_of)
    sorted_alerts = alerts.orderBy("alert_rank")
    return DailyReport(request, load, sorted_alerts, day_counts, new_notices, labelling)
