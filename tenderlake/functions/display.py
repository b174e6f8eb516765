"""Display formatting for the alert report and the sample of new notices."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    format_number,
    format_string,
    lit,
    substring,
    when,
)

from tenderlake.schema import DEADLINE, ESTIMATE, STATE, TEXT

# Report line templates and the maximum length of the notice text in each.
ALERT_TITLE = "  [%s] %s"
ALERT_DETAIL = "        Encerra: %s  |  Valor est.: R$ %s"
SAMPLE_LINE = "    [%s] %s  |  R$ %s"
ALERT_TEXT_WIDTH = 70
SAMPLE_TEXT_WIDTH = 65
STATE_PLACEHOLDER = "??"
VALUE_PLACEHOLDER = "N/A"


def money(amount: Column) -> Column:
    """Format an amount as 1,234.50 using half-even rounding. Null is shown as 0.00."""
    # Adding zero drops the sign of a negative zero.
    return format_number(coalesce(amount, lit(0.0)) + 0.0, 2)


def _format_state() -> Column:
    return coalesce(col(STATE), lit(STATE_PLACEHOLDER))


def _format_headline(width: int) -> Column:
    return when(col(TEXT) != "", substring(TEXT, 1, width)).otherwise(VALUE_PLACEHOLDER)


def format_alert_title() -> Column:
    """Format the first line of an alert: the state and truncated notice text."""
    return format_string(
        ALERT_TITLE, _format_state(), _format_headline(ALERT_TEXT_WIDTH)
    )


def format_alert_detail() -> Column:
    """Format the second line of an alert: the deadline and estimated value."""
    deadline = coalesce(col(DEADLINE), lit(VALUE_PLACEHOLDER))
    return format_string(ALERT_DETAIL, deadline, money(col(ESTIMATE)))


def format_sample_line() -> Column:
    """Format a one-line summary of a new notice."""
    headline = _format_headline(SAMPLE_TEXT_WIDTH)
    return format_string(SAMPLE_LINE, _format_state(), headline, money(col(ESTIMATE)))
