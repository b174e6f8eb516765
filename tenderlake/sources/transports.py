"""Transports that fetch a request's pages from the live API or replay recorded pages."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from time import sleep
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    create_map,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlake.arguments import Request
from tenderlake.operators.joins import join_null_safe, union_by_name
from tenderlake.operators.pages import validate_pages
from tenderlake.operators.scans import scan_outcomes, walk_validated_pages
from tenderlake.operators.slices import with_rank
from tenderlake.schema import API_PAGES
from tenderlake.sources import paging, web
from tenderlake.sources.channels import Channel, LiveChannel
from tenderlake.sources.landing import PageLanding
from tenderlake.sources.paging import Paginator
from tenderlake.sources.versions import create_empty_df
from tenderlake.sources.workspace import StageFn, staging

# The columns that define a scan's query: its date window and modality.
SCAN_WINDOW = ["data_inicial", "data_final", "modalidade"]
SCAN = ["scan_id", "run_id", *SCAN_WINDOW]

_SCANS = StructType([API_PAGES[name] for name in SCAN])

# Maximum pages to prefetch based on one response, in case its remaining-page count is far off.
_READ_AHEAD = 1000


class Transport(Protocol):
    """A source of API pages. Transports with the same `address` return equivalent results."""

    address: str

    def fetch(
        self, request: Request, completed_scans_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one `schema.API_PAGES` row per response. The result is stable across reads.

        `completed_scans_df` lists this request's already completed scans, which can be skipped.
        """


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the landed pages whose date window falls within the requested one."""

    pages: DataFrame
    address: str = "recorded"

    def fetch(
        self, request: Request, completed_scans_df: DataFrame | None = None
    ) -> DataFrame:
        pages_df = self.pages
        if request.start is not None:
            pages_df = pages_df.where(col("data_inicial") >= request.start)
        if request.end is not None:
            pages_df = pages_df.where(col("data_final") <= request.end)
        if request.modalities:
            pages_df = pages_df.where(col("modalidade").isin(*request.modalities))
        return (
            pages_df
            if completed_scans_df is None
            else pages_df.join(completed_scans_df, "scan_id", "left_anti")
        )


@dataclass(frozen=True)
class HttpTransport:
    """Paginates an endpoint on the executors and writes every response to the landing zone.

    `parameters` are sent with every request, along with the page number and any date window and
    modality. There is one scan per modality and day, unless `split_by_day` is disabled. A failed
    scan is retried from the start up to `retries` times, `retry_delay` seconds apart. A scan that
    exceeds `max_pages` raises an error. Responses are persisted as they arrive, so later Spark
    actions never repeat a request.

    Pagination stops at the first failed page unless `read_ahead` is enabled. In that case, the
    remaining pages reported by the first page are prefetched concurrently, so one long scan gets
    the same parallelism as many short ones.
    """

    base_url: str
    landing: PageLanding
    endpoint: str = paging.ENDPOINT
    parameters: Mapping[str, object] = field(default_factory=dict)
    timeout: float = web.DEFAULT_TIMEOUT
    retries: int = paging.DEFAULT_RETRIES
    retry_delay: float = paging.DEFAULT_RETRY_DELAY
    split_by_day: bool = True
    read_ahead: bool = False
    max_pages: int = paging.MAX_PAGES
    channel: Channel = field(default_factory=LiveChannel)

    def __post_init__(self) -> None:
        self._pager()

    @property
    def address(self) -> str:
        """The endpoint URL with the query parameters shared by all requests."""
        return self._pager().url({})

    def fetch(
        self, request: Request, completed_scans_df: DataFrame | None = None
    ) -> DataFrame:
        scans_df = self.scans(request)
        if completed_scans_df is not None:
            scans_df = join_null_safe(
                scans_df,
                completed_scans_df.select(*SCAN_WINDOW),
                SCAN_WINDOW,
                "left_anti",
            )
        with self.responses(scans_df) as (responses_df, _):
            return self.landing.land(responses_df)

    def scans(self, request: Request) -> DataFrame:
        """Expand a request into scans for the landing zone's next run."""
        scans = request.scans(*self.landing.next_ids(), self.split_by_day)
        self._pager().require_unset(scans[0])
        arrow_table = pa.Table.from_pylist(scans, to_arrow_schema(_SCANS))
        return self.landing.spark.createDataFrame(arrow_table, _SCANS)

    def scans_for_each(self, df: DataFrame, column: str, parameter: str) -> DataFrame:
        """Build one scan per row for the next run, each sending `column` as `parameter`.

        These scans have no date window or modality, and there is no limit on their number.
        """
        self._pager().require_unset({"parameters": {parameter: ""}})
        run_id, first_scan_id = self.landing.next_ids()
        scans_df = with_rank(df, [column], "scan_id").withColumns(
            {
                "scan_id": col("scan_id") + first_scan_id - 1,
                "run_id": lit(run_id),
                "parameters": create_map(lit(parameter), col(column).cast("string")),
            }
        )
        return union_by_name(create_empty_df(df.sparkSession, _SCANS), scans_df)

    @contextmanager
    def responses(self, scans_df: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Run the scans with retries. Yield all responses with their `url`, and the failed scans."""
        scan_columns = [
            name for name in (*SCAN, "parameters") if name in scans_df.columns
        ]
        with staging() as stage:
            response_dfs, pending_df = [], stage(scans_df.select(*scan_columns))
            for attempt in range(1, self.retries + 2):
                if attempt > 1:
                    sleep(self.retry_delay)
                fetched_dfs, validated_dfs = zip(
                    *self._waves(pending_df, attempt, stage)
                )
                response_dfs += fetched_dfs
                outcomes_df = scan_outcomes(
                    walk_validated_pages(reduce(DataFrame.union, validated_dfs))
                )
                failures_df = outcomes_df.where(col("outcome") == "failed")
                pending_df = stage(pending_df.join(failures_df, "scan_id", "left_semi"))
                if pending_df.isEmpty():
                    break
            yield reduce(DataFrame.union, response_dfs), pending_df

    def _pager(self) -> Paginator:
        request_limits = self.timeout, self.retries, self.retry_delay, self.max_pages
        return Paginator(
            self.base_url, self.endpoint, dict(self.parameters), *request_limits
        )

    def _waves(
        self, scans_df: DataFrame, attempt: int, stage: StageFn
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Run one attempt of each scan, fetching in rounds until a final or failed page.

        Yields the raw responses and validated pages of each round.
        """
        last_page = col("first_page") if self.read_ahead else lit(self.max_pages)
        pending_df = scans_df.withColumn("first_page", lit(1))
        while True:
            page_ranges_df = pending_df.withColumns(
                {"last_page": last_page, "attempt": lit(attempt)}
            )
            responses_df = stage(
                self.channel.exchange(page_ranges_df, self._pager().walk)
            )
            validated_df = stage(validate_pages(responses_df))
            yield responses_df, validated_df
            unfinished_df = _get_unfinished_scans(validated_df)
            max_page_reached = unfinished_df.agg(F.max("reached")).first()[0]
            if max_page_reached is None:
                return
            if max_page_reached >= self.max_pages:
                raise ValueError(
                    f"a scan has not ended within max_pages={self.max_pages}"
                )
            pages_to_fetch = least(
                "pages_left", lit(_READ_AHEAD if self.read_ahead else 1)
            )
            end_page = least(
                col("reached") + greatest(pages_to_fetch, lit(1)), lit(self.max_pages)
            )
            next_pages = sequence(col("reached") + 1, end_page.cast("int"))
            pending_df = scans_df.join(unfinished_df, "scan_id")
            pending_df = pending_df.select(
                *scans_df.columns, explode(next_pages).alias("first_page")
            )


def _get_unfinished_scans(validated_df: DataFrame) -> DataFrame:
    """Return the scans that neither finished nor failed in a fetch round."""
    progress_df = validated_df.groupBy("scan_id").agg(
        bool_or(col("problem").isNotNull() | col("is_last")).alias("ended"),
        F.max("pagina").alias("reached"),
        max_by("pages_left", "pagina").alias("pages_left"),
    )
    return progress_df.where(~col("ended"))
