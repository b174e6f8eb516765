"""Alerts for notices with upcoming proposal deadlines."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tenderlake.arguments import (
    DEFAULT_ALERT_DAYS,
    format_as_of,
    validate_count,
    to_naive_utc,
)
from tenderlake.functions.dates import instant_of, timestamp_literal, add_days
from tenderlake.functions.display import format_alert_detail, format_alert_title
from tenderlake.functions.predicates import closes_within
from tenderlake.operators.normalize import project
from tenderlake.operators.slices import with_rank
from tenderlake.schema import DEADLINE, ESTIMATE, KEY, STATE, TEXT, TOWN
from tenderlake.sources.tables import NoticeTable

ALERT_FIELDS = (KEY, TEXT, DEADLINE, ESTIMATE, "modalidade_nome", TOWN, STATE)


@dataclass(frozen=True)
class Alerts:
    """Notices with upcoming deadlines. `closing` holds their `ALERT_FIELDS`, unsorted."""

    closing: DataFrame

    @property
    def ranked(self) -> DataFrame:
        """The alerts sorted by deadline, then key, with a 1-based `alert_rank`."""
        return with_rank(self.closing, [DEADLINE, KEY], "alert_rank").orderBy(
            "alert_rank"
        )

    @property
    def lines(self) -> DataFrame:
        """The formatted title and detail lines for each alert in the report."""
        return self.closing.select(
            KEY,
            format_alert_title().alias("title_line"),
            format_alert_detail().alias("detail_line"),
        )

    @property
    def summary(self) -> DataFrame:
        """A single row with the alert count in `total_alertas`."""
        return self.closing.agg(count("*").alias("total_alertas"))


def find_alerts(
    notices: DataFrame, as_of: datetime | None = None, days: int = DEFAULT_ALERT_DAYS
) -> Alerts:
    """Find notices with a deadline within `days` days after `as_of`, regardless of status."""
    validate_count("days", days)
    return Alerts(
        project(notices.filter(closes_within(to_naive_utc(as_of), days)), *ALERT_FIELDS)
    )


def find_stored_alerts(
    table: NoticeTable, as_of: datetime | None = None, days: int = DEFAULT_ALERT_DAYS
) -> Alerts:
    """Like `find_alerts`, but read only the month partitions with a deadline in the date range."""
    validate_count("days", days)
    as_of = to_naive_utc(as_of)
    closing_notices = table.closing_between(
        format_as_of(as_of), format_as_of(as_of, days)
    )
    return Alerts(project(closing_notices, *ALERT_FIELDS))


def audit_deadline_formats(
    notices: DataFrame, as_of: datetime, days: int = DEFAULT_ALERT_DAYS
) -> DataFrame:
    """Return notices for which string and timestamp comparisons of the deadline disagree."""
    start = timestamp_literal(as_of)
    is_in_range = col("deadline_utc").between(start, add_days(start, days))
    return (
        notices.select(KEY, DEADLINE, instant_of(col(DEADLINE)).alias("deadline_utc"))
        .withColumns(
            {
                "text_alert": closes_within(as_of, days).eqNullSafe(True),
                "time_alert": is_in_range.eqNullSafe(True),
            }
        )
        .filter(col("text_alert") != col("time_alert"))
    )
