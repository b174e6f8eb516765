"""Read input tables, each stored as `NAME.parquet` (file or directory), with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tenderlake import schema
from tenderlake.sources.files import create_file_stream_reader

SCHEMAS = {
    "api_pages": schema.API_PAGES,
    "raw_notices": schema.RAW_NOTICES,
    "stored_notices": schema.STORED_NOTICES,
    "model_replies": schema.MODEL_REPLIES,
    "flow_runs": schema.FLOW_RUNS,
    "segment_taxonomy": schema.SEGMENT_TAXONOMY,
}

# Capped because the segments are listed in every prompt and become literals in query plans.
MAX_SEGMENTS = 1000

STREAM_BATCH_BYTES = 2**40


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
        """Read a table as a file stream, splitting any backlog into size-limited micro-batches."""
        # A file stream accepts a single file only when the path is a glob.
        path = f"{self.folder}/{{{name}}}.parquet"
        reader = create_file_stream_reader(self.spark, SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)

    def segments(self) -> tuple[str, ...]:
        """Return the business segments in match priority order."""
        rows = (
            self.read("segment_taxonomy")
            .orderBy("ordem", "segmento")
            .take(MAX_SEGMENTS + 1)
        )
        if len(rows) > MAX_SEGMENTS:
            raise ValueError(f"a taxonomy may hold at most {MAX_SEGMENTS} segments")
        return tuple(row.segmento for row in rows)
