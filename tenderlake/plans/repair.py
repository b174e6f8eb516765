"""Deduplicate notices imported from another store so that the table can accept upserts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit
from pyspark.sql.types import StructType

from tenderlake.functions.numbers import total
from tenderlake.operators.joins import MAX_BROADCAST_ROWS, union_by_name
from tenderlake.operators.keys import NULL_SAFE_KEY, with_null_safe_key
from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.versions import VersionedFolder, make_run_tag
from tenderlake.sources.workspace import staged

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairResult:
    """Persisted `kept` rows and quarantined duplicates (`set_aside`, with `kept_store_id`)."""

    kept: DataFrame
    set_aside: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Return the union of both outputs, with `outcome` set to 'kept' or 'set_aside'."""
        deduplicated = self.kept.withColumns(
            {"outcome": lit("kept"), "kept_store_id": col("store_id")}
        )
        return union_by_name(
            deduplicated, self.set_aside.withColumn("outcome", lit("set_aside"))
        )

    @property
    def summary(self) -> DataFrame:
        """Return one row with the `kept` and `set_aside` row counts."""
        outcomes = ("kept", "set_aside")
        return self.rows.agg(
            *(count_if(col("outcome") == name).alias(name) for name in outcomes)
        )


def deduplicate_keys(
    notices: DataFrame,
    table: NoticeTable,
    output: str,
    run: str | None = None,
    schema: StructType | None = None,
) -> RepairResult:
    """Overwrite the table with each key's highest-`store_id` row and quarantine the duplicates.

    Keys are compared exactly, and all null keys count as one key. Row values are not modified.
    Duplicates are written under `output` first, so every row is always in at least one location.
    A rerun supersedes both outputs. If given, `schema` overrides the table's current schema.
    """
    tag = make_run_tag(run)
    quarantine = VersionedFolder(table.spark, output, "set_aside")
    keyed_notices = with_null_safe_key(notices)
    observation = Observation()
    duplicate_counts = (
        keyed_notices.groupBy(NULL_SAFE_KEY)
        .agg(
            F.max("store_id").alias("kept_store_id"), (count("*") - 1).alias("_surplus")
        )
        .observe(
            observation, total("_surplus").alias("surplus"), count("*").alias("keys")
        )
        .filter(col("_surplus") > 0)
    )
    with staged(duplicate_counts.drop("_surplus")) as duplicate_keys:
        num_duplicates = observation.get["surplus"]
        if can_broadcast := num_duplicates <= MAX_BROADCAST_ROWS:
            duplicate_keys = broadcast(duplicate_keys)
        # With no duplicate keys, limit(0) lets Catalyst prune the join and one of the two scans.
        joined = keyed_notices.join(
            duplicate_keys if num_duplicates else duplicate_keys.limit(0),
            NULL_SAFE_KEY,
            "left",
        )
        is_duplicate = coalesce(col("store_id") < col("kept_store_id"), lit(False))
        duplicates = joined.filter(is_duplicate) if num_duplicates else joined.limit(0)
        quarantined_rows = quarantine.save(duplicates.drop(NULL_SAFE_KEY), tag)
        if num_duplicates and num_duplicates != quarantined_rows.count():
            raise ValueError("rows that share a key need different, non-null store ids")
        deduplicated = joined.filter(~is_duplicate).select(*notices.columns)
        scanned = can_broadcast and observation.get["keys"] > table.rows_per_file
        table_rows = table.replace(
            deduplicated, tag, unique=True, columns=schema, scanned=scanned
        )
    if num_duplicates:
        log.warning(
            "%d rows repeat a key and were set aside in %s",
            num_duplicates,
            quarantine.folder.path,
        )
    return RepairResult(table_rows, quarantined_rows)
