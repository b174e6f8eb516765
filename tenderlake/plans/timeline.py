"""Daily time series of open notice counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from tenderlake.functions.dates import day_of
from tenderlake.functions.numbers import total
from tenderlake.operators.joins import union_by_name
from tenderlake.schema import AGENCY, DEADLINE, LABEL, PUBLISHED
from tenderlake.sources.workspace import materialize


def open_timeline(notices: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count `opened`, `closed` and open notices, and their distinct agencies, per day and segment.

    A notice is open from its publication date through its deadline date, regardless of status.
    To avoid exploding it into one row per day, a running sum adds +1 when it opens and -1 when it
    closes. Each agency's overlapping notices are first trimmed to disjoint intervals, so the same
    running sum gives an exact distinct count of agencies.
    """
    num_days = (end_date - start_date).days + 1
    if num_days < 1:
        raise ValueError("the first day lies after the last")
    origin = lit(start_date.isoformat()).cast("date")

    def to_day_offset(day: Column) -> Column:
        """Return days since `origin`, clamped to [-1, num_days] to bound every window below."""
        return greatest(lit(-1), least(datediff(day, origin), lit(num_days)))

    open_date = day_of(col(PUBLISHED))
    close_date = day_of(col(DEADLINE))
    intervals = (
        notices.filter(open_date <= close_date)
        .groupBy(
            LABEL,
            AGENCY,
            to_day_offset(open_date).alias("opens"),
            to_day_offset(close_date).alias("closes"),
        )
        .count()
    )
    agency_window = Window.partitionBy(LABEL, "cnpj").orderBy("opens", "closes")
    max_prior_close = F.max("closes").over(
        agency_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn(
        "extends_from", greatest("opens", max_prior_close + 1)
    )
    agency_delta = (
        col("cnpj").isNotNull() & (col("extends_from") <= col("closes"))
    ).cast("long")

    def build_event(day: Column, **deltas: Column) -> Column:
        metric_names = ("opened", "closed", "agencies")
        return struct(
            day.alias("day"),
            *(deltas.get(name, lit(0)).alias(name) for name in metric_names)
        )

    events = array(
        build_event(col("opens"), opened=col("count")),
        build_event(col("closes"), closed=col("count")),
        build_event(col("extends_from"), agencies=agency_delta),
        build_event(col("closes") + 1, agencies=-agency_delta),
    )
    sum_exprs = [total(name).alias(name) for name in ("opened", "closed", "agencies")]
    daily_deltas = materialize(
        intervals.select(LABEL, inline(events)).groupBy(LABEL, "day").agg(*sum_exprs)
    )
    day_offsets = explode(sequence(lit(0), lit(num_days - 1)))
    date_spine = daily_deltas.select(LABEL).distinct().withColumn("day", day_offsets)
    cumulative_window = Window.partitionBy(LABEL).orderBy("day")
    open_at_day_end = F.sum(col("opened") - col("closed")).over(cumulative_window)
    return (
        union_by_name(daily_deltas, date_spine)
        .groupBy(LABEL, "day")
        .agg(*sum_exprs)
        .select(
            date_add(origin, col("day")).alias("calendar_day"),
            LABEL,
            "opened",
            "closed",
            (open_at_day_end + col("closed")).alias("open_notices"),
            F.sum("agencies").over(cumulative_window).alias("open_agencies"),
        )
        .filter(col("calendar_day").between(origin, date_add(origin, num_days - 1)))
    )
