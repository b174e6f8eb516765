"""The landing zone that stores fetched API pages before they are loaded."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.schema import API_PAGES
from tenderlake.sources.files import Folder, create_file_stream_reader

_DELIVERY_GLOB = "[0-9]*"

# Spark writes the first part file even when it is empty, so every delivery has one.
_FIRST_PART_GLOB = "part-00000-*"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class PageLanding:
    """Stores API pages in numbered deliveries, each containing complete runs.

    Validating a scan requires all of its pages. Each delivery is therefore written to a hidden
    staging directory and then renamed, so it becomes visible to streams atomically. Where directory
    renames are not atomic, as on some object stores, run the stream only after landing finishes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def land(self, pages_df: DataFrame) -> DataFrame:
        """Write the pages of one or more complete runs as a new delivery and read them back."""
        staging_dir = f"_incoming-{uuid.uuid4().hex}"
        pages_df.to(API_PAGES).write.parquet(self.folder.child(staging_dir))
        delivery_id = self.folder.next_number()
        self.folder.rename(staging_dir, f"{delivery_id:06d}")
        return self.read([delivery_id])

    def deliveries(self) -> list[int]:
        """Return the IDs of all landed deliveries in ascending order."""
        return sorted(map(int, self.folder.names(_DELIVERY_GLOB)))

    def read(self, deliveries: Sequence[int] = ()) -> DataFrame:
        """Read the pages of the given deliveries, or of all deliveries by default."""
        dir_names = [f"{delivery_id:06d}" for delivery_id in deliveries] or [
            _DELIVERY_GLOB
        ]
        return self.spark.read.schema(API_PAGES).parquet(
            *map(self.folder.child, dir_names)
        )

    def arrivals(self, max_per_batch: int) -> DataFrame:
        """Return a stream with one row per delivery, up to `max_per_batch` per micro-batch.

        Rate-limiting a stream of the pages themselves, by files or by bytes, could split a run.
        """
        reader = create_file_stream_reader(self.spark, _BINARY_FILE_SCHEMA).option(
            "maxFilesPerTrigger", max_per_batch
        )
        files_df = reader.load(
            self.folder.child(f"{_DELIVERY_GLOB}/{_FIRST_PART_GLOB}"), "binaryFile"
        )
        return files_df.select("path")

    def last_run_id(self) -> int | None:
        """Return the highest landed run ID, or None if there is none."""
        return self._last_ids()[0]

    def next_ids(self) -> tuple[int, int]:
        """Return the next run ID and the first scan ID for that run."""
        run_id, scan_id = self._last_ids()
        return (run_id or 0) + 1, (scan_id or 0) + 1

    def _last_ids(self) -> tuple[int | None, int | None]:
        if not self.deliveries():
            return None, None
        return self.read().agg(F.max("run_id"), F.max("scan_id")).first()
