"""Weekly digest of opportunities with upcoming deadlines, partitioned by business segment."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
)

from tenderlake.arguments import DEFAULT_ALERT_DAYS, validate_count, to_naive_utc
from tenderlake.functions.numbers import total
from tenderlake.functions.predicates import closes_within, published_on
from tenderlake.functions.text import words
from tenderlake.models.labeller import Labeller, require_labeller
from tenderlake.operators.normalize import project
from tenderlake.plans.alerts import ALERT_FIELDS
from tenderlake.plans.categorize import work_off_backlog
from tenderlake.plans.ingest import merge_records
from tenderlake.schema import DEADLINE, ESTIMATE, KEY, LABEL, PUBLISHED, STATE
from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.versions import VersionedFolder


def publish_digest(
    raw: DataFrame,
    table: NoticeTable,
    labeller: Labeller,
    output: str,
    as_of: datetime | None = None,
    days: int = DEFAULT_ALERT_DAYS,
) -> DataFrame:
    """Merge raw records, label pending notices, and write alerts partitioned by segment.

    Partition values are ASCII slugs, such as `segment=saude-e-bem-estar`. Each digest supersedes
    the previous one. Returns one summary row per segment and state.
    """
    as_of = to_naive_utc(as_of)
    validate_count("days", days)
    require_labeller(labeller)
    digests = VersionedFolder(table.spark, output, "digest")

    merge_records(raw, table)
    work_off_backlog(table, labeller, output)
    notices = table.read().filter(closes_within(as_of, days))
    closing_notices = project(notices, LABEL, PUBLISHED, *ALERT_FIELDS)
    slug = coalesce(array_join(words(col(LABEL), digits=True), "-"), lit("unlabelled"))
    alerts = digests.save(
        closing_notices.withColumn("segment", slug), partition_by="segment"
    )

    next_due = F.min(struct(DEADLINE, col(KEY).isNull().alias("keyless"), KEY))
    return alerts.groupBy(LABEL, STATE).agg(
        count("*").alias("alerts"),
        count_if(published_on(as_of.date())).alias("new_today"),
        total(ESTIMATE).alias("estimated_total"),
        next_due[DEADLINE].alias("next_deadline"),
        next_due[KEY].alias("next_notice"),
    )
