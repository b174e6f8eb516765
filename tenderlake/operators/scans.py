"""Check paginated requests for completeness to determine which landed pages to load.

A scan is one paginated request. An attempt is complete when every page from 1 to a last page is
present and valid. A scan delivers the records on those pages of its earliest complete attempt.
A scan with no complete attempt delivers no records.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tenderlake.functions.numbers import total
from tenderlake.operators.pages import validate_pages, page_records

# Scans are processed in blocks of this many pages, to spread very long scans across tasks.
PAGES_PER_BLOCK = 256

_BLOCK_KEYS = ["scan_id", "attempt", "block"]
_SCAN_START_COLUMNS = [
    "run_id",
    "data_inicial",
    "data_final",
    "modalidade",
    "fetched_at",
]


def _with_block(df: DataFrame) -> DataFrame:
    return df.withColumn("block", floor(col("pagina") / PAGES_PER_BLOCK))


def _summarize_blocks(validated_pages: DataFrame) -> DataFrame:
    """Aggregate each block's pages, up to and including the first one flagged `is_last`."""
    page_number = col("pagina")
    block_window = Window.partitionBy(*_BLOCK_KEYS)
    block_end = F.min(when(col("is_last") & (page_number >= 1), page_number)).over(
        block_window
    )
    is_duplicate = (
        lag(page_number).over(block_window.orderBy(page_number)).eqNullSafe(page_number)
    )
    is_in_range = page_number.between(1, coalesce("block_end", "pagina"))
    is_invalid = is_in_range & col("problem").isNotNull()
    return (
        _with_block(validated_pages)
        .withColumns({"repeats": is_duplicate, "block_end": block_end})
        .groupBy(*_BLOCK_KEYS)
        .agg(
            F.min("block_end").alias("block_end"),
            F.min(struct("page_id", *_SCAN_START_COLUMNS)).alias("start"),
            count_if(is_in_range & ~col("repeats")).alias("pages"),
            total(when(is_in_range, col("records"))).alias("records"),
            F.min(when(is_invalid, struct("pagina", "problem", "http_status"))).alias(
                "bad_page"
            ),
        )
    )


def walk_validated_pages(validated_pages: DataFrame) -> DataFrame:
    """Like `walk_scans`, for pages already processed by `validate_pages`."""
    attempt_window = Window.partitionBy("scan_id", "attempt")
    ordered_window = attempt_window.orderBy("block")
    last_block = floor(col("last_page") / PAGES_PER_BLOCK)
    is_in_range = col("last_page").isNull() | (col("block") <= last_block)
    is_complete = col("bad_page").isNull() & (col("pages_found") == col("last_page"))
    used_attempt = F.min(when(is_complete, col("attempt"))).over(
        Window.partitionBy("scan_id")
    )
    return (
        _summarize_blocks(validated_pages)
        .repartition("scan_id")
        .withColumns(
            {
                "last_page": F.min("block_end").over(attempt_window),
                "opens_attempt": row_number().over(ordered_window) == 1,
                "records_before": F.sum("records").over(ordered_window)
                - col("records"),
            }
        )
        .withColumns(
            {
                "pages_found": F.sum(when(is_in_range, col("pages"))).over(
                    attempt_window
                ),
                "bad_page": F.min(when(is_in_range, col("bad_page"))).over(
                    attempt_window
                ),
            }
        )
        .withColumn("used", is_in_range & col("attempt").eqNullSafe(used_attempt))
    )


def walk_scans(pages: DataFrame) -> DataFrame:
    """Check every attempt for completeness and return one narrow summary row per block of pages.

    `used` flags the blocks whose records are delivered. The result is the input to
    `scan_outcomes` and `filter_delivered`.
    """
    return walk_validated_pages(validate_pages(pages))


def scan_outcomes(block_summaries: DataFrame) -> DataFrame:
    """Return one row per scan with its request parameters, outcome, counts and failure reason.

    `failure` is the error on the latest attempt's first invalid page, with `failed_page` and
    `failed_status`, or 'missing_page' if that attempt has a gap or never reaches a last page.
    """
    is_used = col("used")
    is_failed = col("used_attempt").isNull()
    return (
        block_summaries.groupBy("scan_id")
        .agg(
            F.min("start").alias("start"),
            count_if("opens_attempt").alias("attempts"),
            F.min(when(is_used, col("attempt"))).alias("used_attempt"),
            total(when(is_used, col("pages"))).alias("pages_read"),
            total(when(is_used, col("records"))).alias("records"),
            max_by("bad_page", "attempt").alias("bad_page"),
        )
        .select(
            "scan_id",
            *(f"start.{name}" for name in _SCAN_START_COLUMNS),
            when(is_failed, "failed").otherwise("complete").alias("outcome"),
            "attempts",
            "used_attempt",
            "pages_read",
            "records",
            when(is_failed, coalesce("bad_page.problem", lit("missing_page"))).alias(
                "failure"
            ),
            when(is_failed, col("bad_page.pagina")).alias("failed_page"),
            when(is_failed, col("bad_page.http_status")).alias("failed_status"),
        )
    )


def filter_delivered(df: DataFrame, block_summaries: DataFrame) -> DataFrame:
    """Filter pages, or rows derived from them, to those delivered by their scan.

    For a full archive, `block_summaries` is too large to broadcast. Select only the required
    columns first, so that the join does not shuffle the page bodies.
    """
    used_blocks = block_summaries.filter("used").select(
        *_BLOCK_KEYS, "last_page", "records_before"
    )
    return (
        _with_block(df)
        .join(used_blocks, _BLOCK_KEYS)
        .filter(col("pagina").between(1, col("last_page")))
        .drop("last_page")
    )


def delivered_records(pages: DataFrame) -> DataFrame:
    """Return the raw records delivered by each scan, with a 1-based `scan_position`."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(
        "pagina", "page_id", "page_position"
    )
    return (
        filter_delivered(page_records(pages), walk_scans(pages))
        .withColumn(
            "scan_position", col("records_before") + row_number().over(block_window)
        )
        .drop("block", "records_before")
    )
