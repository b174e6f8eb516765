"""Filter predicates for notices.

Deadlines are compared as unparsed strings to allow predicate pushdown to the Parquet scan.
`plans.alerts.audit_deadline_formats` lists the notices for which this changes the result.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from tenderlake.arguments import format_as_of
from tenderlake.functions.dates import day_of
from tenderlake.schema import DEADLINE, KEY, LABEL, PUBLISHED, TEXT


def closes_within(as_of: datetime, days: int) -> Column:
    """Match deadlines from `as_of` to `days` later, inclusive, regardless of status."""
    return col(DEADLINE).between(format_as_of(as_of), format_as_of(as_of, days))


def is_open(as_of: datetime) -> Column:
    """Match deadlines that start with a valid date and have not passed, regardless of status."""
    deadline = col(DEADLINE)
    return (deadline >= format_as_of(as_of)) & day_of(deadline).isNotNull()


def published_on(day: date) -> Column:
    """Match publication strings that start with `day`, ignoring any suffix."""
    return col(PUBLISHED).startswith(day.isoformat())


def published_before(day: date) -> Column:
    """Match publication strings that start with a valid date before `day`. Never returns null."""
    return coalesce(
        day_of(col(PUBLISHED)) < lit(day.isoformat()).cast("date"), lit(False)
    )


def has_key() -> Column:
    """Match notices whose key is neither null nor empty."""
    return col(KEY).isNotNull() & (col(KEY) != "")


def is_pending() -> Column:
    """Match notices with non-null text and no business segment label yet."""
    return col(LABEL).isNull() & col(TEXT).isNotNull()
