"""Import an existing document collection from a dump."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bit_xor, col, count, expr, isnull, lit, when, xxhash64

from tenderlake.operators.joins import cross_join_summaries
from tenderlake.plans.repair import deduplicate_keys
from tenderlake.schema import KEY
from tenderlake.sources.dumps import DumpMap, decode_documents
from tenderlake.sources.files import Folder
from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.versions import VersionedFolder, digest
from tenderlake.sources.workspace import staged_in_small_files

log = logging.getLogger(__name__)

DEFAULT_DUMP_MAP = DumpMap()

_IMPORT_TAG_PREFIX = "takeover."


@dataclass(frozen=True)
class DumpImportReport:
    """Rejected records and a single row of `counts` for a dump. All three are written to storage.

    `unreadable` holds each malformed `line`, byte for byte, and its `problem`. `set_aside` holds
    the documents quarantined as duplicates of a key.
    """

    counts: DataFrame
    unreadable: DataFrame
    set_aside: DataFrame

    @property
    def summary(self) -> DataFrame:
        """Return one row counting the `lines` that were `unreadable`, `set_aside` and `kept`.

        A high `keyless` count or many `empty_paths` (paths that are null in every document)
        suggest an incorrect field mapping.
        """
        counts = cross_join_summaries(
            self.counts, self.set_aside.agg(count("*").alias("set_aside"))
        )
        imported_count = (col("lines") - col("unreadable") - col("set_aside")).alias(
            "kept"
        )
        return counts.select(
            "lines", "unreadable", "set_aside", imported_count, "keyless", "empty_paths"
        )


def import_dump(
    dump_path: str,
    table: NoticeTable,
    output: str,
    dump_map: DumpMap = DEFAULT_DUMP_MAP,
) -> DumpImportReport:
    """Atomically overwrite the table with the documents in the file or folder at `dump_path`.

    The table schema includes every field of `dump_map`, and later loads preserve the fields they
    do not specify. Malformed lines and all but the latest document per key are quarantined under
    `output` before the table is written. Raises ValueError if every line is malformed.

    The import is idempotent: rerunning with the same dump and mapping is a no-op, so subsequent
    loads are preserved. A different mapping or a changed dump rebuilds the table.
    """
    spark = table.spark
    counts_store, malformed_store, duplicates_store = (
        VersionedFolder(spark, output, name)
        for name in ("dump_counts", "unreadable", "set_aside")
    )
    tag = _IMPORT_TAG_PREFIX + digest(_fingerprint_dump(spark, dump_path), dump_map)
    if [run for run in table.runs() if run.startswith(_IMPORT_TAG_PREFIX)][-1:] != [
        tag
    ]:
        lines = spark.read.text(dump_path, recursiveFileLookup=True)
        observation = Observation()
        observed = decode_documents(lines, dump_map).observe(
            observation, *_decode_metrics(dump_map)
        )
        with staged_in_small_files(observed) as decoded:
            metrics = observation.get
            malformed = (
                decoded.dropna(subset="problem")
                if metrics["unreadable"]
                else decoded.limit(0)
            )
            malformed_store.save(malformed.select("line", "problem"), tag)
            counts_store.save(_build_counts_df(spark, metrics, dump_map), tag)
            if metrics["unreadable"]:
                if metrics["unreadable"] == metrics["lines"]:
                    raise ValueError(
                        f"{dump_path} has no readable line; see {malformed_store.folder.path}"
                    )
                log.warning(
                    "see %s for %d bad lines",
                    malformed_store.folder.path,
                    metrics["unreadable"],
                )
            documents = decoded.filter(isnull("problem")).select("row.*")
            deduplicate_keys(documents, table, output, tag, dump_map.table_schema())
    return DumpImportReport(
        counts_store.read(tag), malformed_store.read(tag), duplicates_store.read(tag)
    )


def _fingerprint_dump(spark: SparkSession, dump_path: str) -> int | None:
    """Hash the dump's file metadata to detect changes without reading file contents."""
    if not Folder(spark, dump_path).has(""):
        raise FileNotFoundError(f"there is no dump at {dump_path}")
    files = spark.read.load(dump_path, "binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


def _decode_metrics(dump_map: DumpMap) -> list[Column]:
    """Build the metrics observed while decoding. `values` has a non-null count per mapped field."""
    count_exprs = (f"count(row.{field.path})" for field in dump_map.field_map.fields)
    return [
        count("*").alias("lines"),
        count("problem").alias("unreadable"),
        count(when(isnull("problem") & isnull(f"row.{KEY}"), 1)).alias("keyless"),
        expr(f"array({', '.join(count_exprs)})").alias("values"),
    ]


def _build_counts_df(
    spark: SparkSession, metrics: dict, dump_map: DumpMap
) -> DataFrame:
    field_counts = zip(dump_map.field_map.fields, metrics["values"], strict=True)
    empty_paths = [
        field.json_path for field, non_null_count in field_counts if not non_null_count
    ]
    count_columns = ("lines", "unreadable", "keyless")
    return spark.range(1, numPartitions=1).select(
        *(lit(metrics[name]).cast("bigint").alias(name) for name in count_columns),
        lit(empty_paths).cast("array<string>").alias("empty_paths"),
    )
