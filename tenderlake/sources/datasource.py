"""Spark data source for the paginated API, with one scan per day and procurement method.

    pages = spark.read.format(register_source(spark)).load(
        url="https://source.example/api", start="20260401", end="20260406", modalities="1,6,8"
    )

Each row is one response, with schema `paging.RESPONSES`. A partition paginates each of its scans to
the last page, and retries from page 1 after a failed page. A scan that exhausts its retries does
not fail the read: use `operators.scans` to find which scans are complete. Every action repeats the
requests, so write the pages to storage before using them.

Only `url` is required. The other options are:

- `start`, `end`: the publication window, as yyyyMMdd. Set `splitByDay` to false to request it as a
  single date range.
- `modalities`: comma-separated procurement methods.
- `endpoint`, `parameters`: the API endpoint and a query string such as `tamanhoPagina=50&uf=SP`.
- `timeout`, `retries`, `retryDelay`, `maxPages`: see `transports.HttpTransport`.
- `runId`, `firstScanId`: the IDs assigned to the pages. `PageLanding.next_ids` returns unused ones.
- `maxPartitions`: each scan gets its own task, up to this limit. Beyond it, consecutive scans share
  a partition, since task startup costs far more than a short scan.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from time import sleep
from urllib.parse import parse_qs

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from tenderlake.arguments import Request, validate_count
from tenderlake.sources import paging, web
from tenderlake.sources.paging import Paginator, PageStatus

FORMAT = "paged_notices"

DEFAULT_MAX_PARTITIONS = 128


def register_source(
    spark: SparkSession, send: web.SendFn = web.send, name: str = FORMAT
) -> str:
    """Register the data source with the session and return its name for `spark.read.format`.

    `send` makes the requests. Each task gets its own copy of it.
    """

    class PagedNotices(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            # Spark requests the schema during `load`, so validate the options here to fail fast.
            ScanReader.of(self.options, send)
            return paging.RESPONSES

        def reader(self, schema: StructType) -> DataSourceReader:
            return ScanReader.of(self.options, send)

    spark.dataSource.register(PagedNotices)
    return name


@dataclass(frozen=True)
class ScanReader(DataSourceReader):
    """Splits a request's scans into input partitions and fetches each partition's pages."""

    pager: Paginator
    send: web.SendFn
    request: Request
    split_by_day: bool
    run_id: int
    first_scan_id: int
    max_partitions: int = DEFAULT_MAX_PARTITIONS

    def __post_init__(self) -> None:
        validate_count("maxPartitions", self.max_partitions, at_least=1)

    @classmethod
    def of(cls, options: Mapping[str, str], send: web.SendFn) -> "ScanReader":
        """Create a reader from `options`. Raises ValueError for unknown or invalid options."""
        remaining = {name.lower(): value for name, value in options.items()}
        paginator = Paginator(
            remaining.pop("url", ""),
            remaining.pop("endpoint", paging.ENDPOINT),
            parse_qs(
                remaining.pop("parameters", ""),
                keep_blank_values=True,
                strict_parsing=True,
            ),
            float(remaining.pop("timeout", web.DEFAULT_TIMEOUT)),
            int(remaining.pop("retries", paging.DEFAULT_RETRIES)),
            float(remaining.pop("retrydelay", paging.DEFAULT_RETRY_DELAY)),
            int(remaining.pop("maxpages", paging.MAX_PAGES)),
        )
        methods = tuple(
            map(int, remaining.pop("modalities", "").replace(",", " ").split())
        )
        reader = cls(
            paginator,
            send,
            Request(
                remaining.pop("start", None),
                remaining.pop("end", None),
                methods or None,
            ),
            remaining.pop("splitbyday", "true").lower() != "false",
            int(remaining.pop("runid", 1)),
            int(remaining.pop("firstscanid", 1)),
            int(remaining.pop("maxpartitions", DEFAULT_MAX_PARTITIONS)),
        )
        if remaining:
            raise ValueError(f"the paged source has no option {sorted(remaining)}")
        paginator.require_unset(reader.partitions()[0].value[0])
        return reader

    def partitions(self) -> list[InputPartition]:
        scans = self.request.scans(self.run_id, self.first_scan_id, self.split_by_day)
        num_partitions = min(len(scans), self.max_partitions)
        boundaries = (
            len(scans) * i // num_partitions for i in range(num_partitions + 1)
        )
        return [InputPartition(scans[start:end]) for start, end in pairwise(boundaries)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return paging.to_arrow_batches(
            chain.from_iterable(map(self._attempts, partition.value))
        )

    def _attempts(self, scan: dict) -> Iterator[dict]:
        page_range = {"first_page": 1, "last_page": self.pager.max_pages}
        for attempt in range(1, self.pager.retries + 2):
            if attempt > 1:
                sleep(self.pager.retry_delay)
            for response in self.pager.walk(
                scan | page_range | {"attempt": attempt}, self._get
            ):
                yield response
            status = paging.classify_response(response)
            if status is PageStatus.GO_ON:
                raise ValueError(
                    f"a scan has not ended within maxPages={self.pager.max_pages}"
                )
            if status is PageStatus.FINISH:
                return

    def _get(self, url: str, page: int, timeout: float) -> tuple[int, str]:
        return self.send(url, timeout=timeout)
