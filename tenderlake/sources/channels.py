"""Request backends for transports: live HTTP or replay of recorded responses."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    posexplode,
    sequence,
    struct,
    when,
)

from tenderlake.arguments import validate_count
from tenderlake.operators.pages import validate_pages
from tenderlake.operators.slices import shuffle_partitions
from tenderlake.sources import web
from tenderlake.sources.paging import RESPONSES, GetPageFn, to_arrow_batches

# Fetches a range of one scan's pages in order, yielding one `RESPONSES` row per request.
PaginateFn = Callable[[dict, GetPageFn], Iterator[dict]]

_ATTEMPT_KEYS = ["scan_id", "attempt"]
_PAGE_KEYS = [*_ATTEMPT_KEYS, "pagina"]


class Channel(Protocol):
    """Runs paginated requests on the executors."""

    def exchange(self, page_ranges: DataFrame, paginate: PaginateFn) -> DataFrame:
        """Paginate through each row of `page_ranges` and return the responses."""


@dataclass(frozen=True)
class LiveChannel:
    """Sends requests over HTTP, distributed across `connections` tasks."""

    connections: int = 8
    send: web.SendFn = web.send

    def __post_init__(self) -> None:
        validate_count("connections", self.connections, at_least=1)

    def exchange(self, page_ranges: DataFrame, paginate: PaginateFn) -> DataFrame:
        def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
            for page_range in rows:
                yield from paginate(
                    page_range, lambda url, _, timeout: self.send(url, timeout=timeout)
                )

        return _fetch_responses(
            page_ranges.repartition(self.connections, "scan_id", "first_page"),
            fetch_partition,
        )


@dataclass(frozen=True)
class RecordedChannel:
    """Replays the first response in `pages` for each scan, attempt and page.

    Requests with no recorded response time out. The recording shows in advance where pagination
    stops, so a single scan's requests can be distributed across all tasks.
    """

    pages: DataFrame

    def exchange(self, page_ranges: DataFrame, paginate: PaginateFn) -> DataFrame:
        def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
            for request in rows:
                yield from paginate(
                    request, partial(_replay_response, request["answer"])
                )

        first_response = F.min(struct("page_id", "http_status", "body")).alias("answer")
        responses = self.pages.groupBy(*_PAGE_KEYS).agg(first_response)
        requests = _expand_page_ranges(
            page_ranges, validate_pages(responses.select(*_PAGE_KEYS, "answer.*"))
        )
        repartitioned = requests.repartition(
            shuffle_partitions(page_ranges.sparkSession), *_PAGE_KEYS
        )
        return _fetch_responses(
            repartitioned.join(responses, _PAGE_KEYS, "left"), fetch_partition
        )


def _expand_page_ranges(
    page_ranges: DataFrame, validated_pages: DataFrame
) -> DataFrame:
    """Explode each range into single-page ranges, up to its first missing, invalid or last page."""
    page = col("pagina")
    first_page = col("first_page")
    has_next = (col("problem").isNull() & ~col("is_last")).cast("int")
    # For each run of consecutive `has_next` pages, the sum is 1 at its start and -1 just past its end.
    boundaries = (
        validated_pages.select(*_PAGE_KEYS, posexplode(array(has_next, -has_next)))
        .groupBy(*_ATTEMPT_KEYS, (page.cast("bigint") + col("pos")).alias("edge"))
        .agg(F.sum("col").alias("change"))
        .filter(col("change") != 0)
    )
    next_boundary = F.min(when(col("edge") > first_page, struct("edge", "change")))
    stop_page = when(col("next.change") < 0, col("next.edge")).otherwise(first_page)
    return (
        page_ranges.join(boundaries, _ATTEMPT_KEYS, "left")
        .groupBy(*page_ranges.columns)
        .agg(next_boundary.alias("next"))
        .withColumn(
            "pagina",
            explode(sequence(first_page, least(stop_page, "last_page").cast("int"))),
        )
        .withColumns({"first_page": page, "last_page": page})
        .drop("next")
    )


def _replay_response(
    answer: dict | None, url: str, page: int, timeout: float
) -> tuple[int | None, str | None]:
    if answer is None:
        raise TimeoutError(url)
    return answer["http_status"], answer["body"]


def _fetch_responses(
    requests: DataFrame, fetch_partition: Callable[[Iterator[dict]], Iterator[dict]]
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_arrow_batches(
            fetch_partition(row for batch in batches for row in batch.to_pylist())
        )

    return requests.mapInArrow(process_batches, RESPONSES)
