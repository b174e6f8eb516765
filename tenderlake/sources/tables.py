"""Parquet tables with file-level, copy-on-write updates by key.

A commit rewrites the files that contain any of its keys and saves a manifest of the files that now
make up the table. File sizes are bounded, so write volume depends on the batch rather than the
table size, and reads are plain scans. Files are partitioned by month.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    lit,
    spark_partition_id,
    struct,
    substring_index,
)
from pyspark.sql.types import DataType, StructType

from tenderlake.arguments import validate_count
from tenderlake.functions.dates import may_overlap_range, extract_year_month, day_bucket
from tenderlake.functions.predicates import published_on
from tenderlake.operators import positions
from tenderlake.operators.joins import join_null_safe, union_by_name
from tenderlake.operators.keys import find_duplicate_keys
from tenderlake.operators.lookup import bloom_filter_options, look_up
from tenderlake.schema import (
    DEADLINE,
    KEY,
    MONTH,
    NOTICE_TABLE,
    PUBLISHED,
    build_struct,
    merge_schemas,
)
from tenderlake.sources.files import Folder
from tenderlake.sources.versions import Version, VersionedFolder, create_empty_df
from tenderlake.sources.workspace import session_defaults, staged

ROWS_PER_FILE = 250_000

# Unchanged rows in files of at least this size are copied without a shuffle. Those in smaller
# files are shuffled together with the new rows, so small files do not accumulate.
LARGE_FILE_BYTES = 1 << 20

# Minimum average file fill ratio for writing scanned rows without a shuffle.
_LEAST_FILL = 0.04

# Keep splits small: each task sorts its output, and rows take ten times their file size in memory.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}

_LISTING = "_files.json"


class DuplicateKeyError(ValueError):
    """Raised when a table that requires unique keys contains duplicates."""


@dataclass(frozen=True)
class _Listing:
    """A commit manifest: the table's data files, data-skipping values per month, and schemas.

    `columns` is the table schema, and `written` also includes the audit columns. File paths are
    relative to the table root, as in `000003-run/month=2026-04/part-0.parquet`.
    """

    files: list[str]
    marks: dict[str, list[str]]
    columns: StructType
    written: StructType
    unique_keys: bool

    def save(self, folder: Folder) -> None:
        folder.write_text(
            _LISTING, json.dumps(vars(self), default=StructType.jsonValue)
        )

    @classmethod
    def load(cls, folder: Folder) -> "_Listing":
        payload = json.loads(folder.read_text(_LISTING))
        schemas = {
            name: StructType.fromJson(payload[name]) for name in ("columns", "written")
        }
        return cls(**payload | schemas)


class KeyedTable:
    """A table partitioned by the month of `dated_by`, with at most `rows_per_file` rows per file.

    `seed` provides the contents before the first commit. That commit copies it, so the table is
    self-contained from then on and the seed's files are never modified.

    Rows may be committed with audit columns in addition to the table schema. A row retains its
    audit values until it is replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        dated_by: str,
        seed: DataFrame | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        validate_count("rows_per_file", rows_per_file, at_least=1)
        self.spark = spark
        self.commits = VersionedFolder(spark, path)
        self.commits.folder.require_only_numbered()
        self.keys = list(keys)
        self.schema = schema
        self.dated_by = dated_by
        self.seed = None if seed is None else seed.select(*schema.names)
        self.rows_per_file = rows_per_file
        self._loaded: dict[Version, _Listing] = {}
        self._checked: _Listing | None = None

    def read(self, **audit_columns: DataType) -> DataFrame:
        """Read the latest committed snapshot. Later commits do not affect the result."""
        manifest = self._listing()
        return self._read(
            manifest.files,
            merge_schemas(manifest.columns, build_struct(**audit_columns)),
        )

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`. Small lookups skip row groups with no match."""
        return look_up(self.read(), keys, self.keys)

    def widen(self, schema: StructType) -> None:
        """Add missing columns and struct fields to the schema. They are null in existing rows."""
        self.schema = merge_schemas(self._listing().columns, schema)

    def update(
        self,
        keys: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        run: str | None = None,
        unique: bool = False,
    ) -> None:
        """Replace the rows matching `keys` with the output of `merge_fn` and commit.

        A single lookup finds the files containing these keys. `merge_fn` receives the matching rows
        and returns their replacements, plus any rows whose keys are known to be new. No other file
        is reread or rewritten. `keys` is evaluated several times. Set `unique` to guarantee that
        `merge_fn` introduces no duplicate keys, so later loads can skip the uniqueness check.
        """
        manifest = self._listing()
        unique = unique and self.has_unique_keys()
        distinct_keys_df = keys.select(*self.keys).distinct()
        schema = merge_schemas(manifest.columns, manifest.written)
        with self._files_holding(manifest, keys) as (touched_files, bitmaps_df):
            untouched_files = [
                file for file in manifest.files if file not in touched_files
            ]
            unindexed_df, matched_df, passthrough_df = self._split(
                touched_files, bitmaps_df, schema
            )
            existing_df = union_by_name(
                join_null_safe(unindexed_df, distinct_keys_df, self.keys, "left_semi"),
                matched_df,
            )
            unchanged_df = join_null_safe(
                unindexed_df, distinct_keys_df, self.keys, "left_anti"
            )
            merged_df = union_by_name(
                unchanged_df, merge_fn(existing_df.select(*manifest.columns.names))
            )
            self._commit(
                merged_df,
                replace(manifest, files=untouched_files, unique_keys=unique),
                run,
                passthrough_df,
            )

    def rewrite(
        self,
        keys: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        audit_columns: Mapping[str, Column],
        run: str | None = None,
        unique: bool = False,
    ) -> DataFrame:
        """Rewrite the whole table with `merge_fn`, which may change only rows matching `keys`.

        For all other rows, `merge_fn` may only add `audit_columns`. Such rows in large files get
        these columns directly and are not shuffled.
        """
        manifest = self._listing()
        schema = manifest.columns
        file_sizes = self._sizes(manifest.files)
        with self._files_holding(
            replace(manifest, files=_filter_large_files(file_sizes)), keys
        ) as (_, bitmaps_df):
            unindexed_df, matched_df, passthrough_df = self._split(
                file_sizes, bitmaps_df, schema
            )
            merged_df, passthrough_df = merge_fn(
                union_by_name(unindexed_df, matched_df)
            ), passthrough_df.withColumns(dict(audit_columns))
            self._commit(
                merged_df, _Listing([], {}, schema, schema, unique), run, passthrough_df
            )
        return self._read(
            self._listing().files, merge_schemas(schema, merged_df.schema)
        )

    def upsert(
        self, df: DataFrame, run: str | None = None, unique: bool = False
    ) -> None:
        """Upsert rows that do not depend on the stored ones. `df` is evaluated only once."""
        with staged(df) as batch_df:
            self.update(batch_df, lambda _: batch_df, run, unique)

    def replace(
        self,
        df: DataFrame,
        run: str | None = None,
        unique: bool = False,
        columns: StructType | None = None,
        scanned: bool = False,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows, including audit columns.

        Set `unique` to guarantee that `df` has no duplicate keys. `columns` replaces the table
        schema. Set `scanned` if `df` comes directly from files and is cheap to reread. In that
        case, only the months that would produce undersized files are shuffled.
        """
        columns = columns or self._listing().columns
        shuffle_df, passthrough_df = df, None
        if scanned and (months := self._gathered_months(df)):
            is_clustered = self._month().isin(months)
            shuffle_df = df.filter(~is_clustered)
            passthrough_df = df.filter(is_clustered)
        self._commit(
            shuffle_df, _Listing([], {}, columns, columns, unique), run, passthrough_df
        )
        self.schema = columns
        return self._read(self._listing().files, merge_schemas(columns, df.schema))

    def compact(self) -> int:
        """Compact each month's files that are under half full and return how many were merged.

        Every batch of new keys adds a small file that all later lookups must open. Compaction
        changes no rows, and commits nothing if there are no files to merge.
        """
        manifest = self._listing()
        if not manifest.files:
            return 0
        row_counts_df = (
            self._read(manifest.files, manifest.columns)
            .groupBy(_file_name_column())
            .count()
        )
        small_files = [
            name
            for name, _ in row_counts_df.filter(
                2 * col("count") < self.rows_per_file
            ).collect()
        ]
        files_per_month = Counter(map(_parse_partition_month, small_files))
        if files_to_compact := {
            file
            for file in small_files
            if files_per_month[_parse_partition_month(file)] > 1
        }:
            df = self._read(
                files_to_compact, merge_schemas(manifest.columns, manifest.written)
            )
            untouched_files = [
                file for file in manifest.files if file not in files_to_compact
            ]
            self._commit(df, replace(manifest, files=untouched_files), None)
        return len(files_to_compact)

    def has_unique_keys(self) -> bool:
        """Return whether the keys are known to be unique, without scanning the table."""
        manifest = self._listing()
        return manifest.unique_keys or manifest == self._checked

    def runs(self) -> list[str]:
        """Return the names of the committed runs, oldest first."""
        return [version.tag for version in self.commits.versions()]

    def superseded_paths(self) -> list[str]:
        """Return the files that `read` no longer uses, for a retention job to expire."""
        all_files = {
            file
            for version in self.commits.versions()
            for file in self._files_in(version.path)
        }
        return sorted(
            map(self.commits.folder.child, all_files - set(self._listing().files))
        )

    def _mark(self) -> Column:
        """Return a low-cardinality string column, tracked per month for partition pruning."""
        return lit("")

    def _month(self) -> Column:
        return extract_year_month(col(self.dated_by).cast("string"))

    def _gathered_months(self, df: DataFrame) -> list[str]:
        """Return the months that are clustered well enough to write without a shuffle.

        A month qualifies if its files would meet the minimum average fill ratio and none of its
        tasks has more than `rows_per_file` rows.
        """
        task_row_count = F.sum("count").over(Window.partitionBy("task"))
        months_df = (
            df.select(spark_partition_id().alias("task"), self._month().alias(MONTH))
            .groupBy("task", MONTH)
            .count()
            .withColumn("in_task", task_row_count)
            .groupBy(MONTH)
            .agg(avg("count").alias("per_file"), F.max("in_task").alias("in_task"))
            .filter(col("per_file") >= _LEAST_FILL * self.rows_per_file)
            .filter(col("in_task") <= self.rows_per_file)
        )
        with session_defaults(self.spark, _SMALL_SPLITS):
            return [month for (month,) in months_df.select(MONTH).collect()]

    def _listing(self) -> _Listing:
        latest = self.commits.latest()
        if latest is None:
            return _Listing(
                [], {}, self.schema, self.schema, unique_keys=self.seed is None
            )
        if latest not in self._loaded:
            self._loaded = {latest: _Listing.load(Folder(self.spark, latest.path))}
        manifest = self._loaded[latest]
        return replace(manifest, columns=merge_schemas(manifest.columns, self.schema))

    def _read(self, files: Collection[str], schema: StructType) -> DataFrame:
        if files:
            return self.spark.read.schema(schema).parquet(
                *map(self.commits.folder.child, files)
            )
        use_seed = self.seed is not None and self.commits.latest() is None
        empty_df = create_empty_df(self.spark, schema)
        return union_by_name(empty_df, self.seed) if use_seed else empty_df

    def _read_months(self, predicate: Callable[[str, list[str]], bool]) -> DataFrame:
        manifest = self._listing()
        months = {
            month
            for month, values in manifest.marks.items()
            if predicate(month, values)
        }
        return self._read(
            [f for f in manifest.files if _parse_partition_month(f) in months],
            manifest.columns,
        )

    def _sizes(self, files: Collection[str]) -> dict[str, int]:
        """Return each file's size in bytes. The `binaryFile` source avoids opening the files."""
        if not files:
            return {}
        files_df = self.spark.read.load(
            list(map(self.commits.folder.child, files)), "binaryFile"
        )
        return dict(files_df.select(_file_name_column(), "length").collect())

    @contextmanager
    def _files_holding(
        self, manifest: _Listing, keys: DataFrame
    ) -> Iterator[tuple[dict[str, int], DataFrame | None]]:
        """Yield the sizes of files containing `keys`, and position bitmaps for the large ones.

        Both come from a single lookup on the key columns.
        """
        if not manifest.files:
            yield {}, None
            return
        observation = Observation()
        file_size = col("_metadata.file_size").alias("_size")
        df = self._read(manifest.files, manifest.columns)
        matched_df = look_up(
            df.select(*self.keys, file_size, _position()), keys, self.keys
        )
        files_metric = collect_set(struct(positions.FILE_PATH, "_size")).alias("files")
        bitmaps_df = positions.build_position_bitmaps(matched_df, "_size").observe(
            observation, files_metric
        )
        with staged(
            bitmaps_df.filter(col("_size") >= LARGE_FILE_BYTES).drop("_size")
        ) as large_file_bitmaps_df:
            yield dict(observation.get["files"]), large_file_bitmaps_df

    def _split(
        self,
        file_sizes: Mapping[str, int],
        bitmaps_df: DataFrame | None,
        schema: StructType,
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Split the files' rows into unindexed rows, rows matched by the bitmaps, and the rest.

        Large files are split by row position. Rows from small files and the seed are unindexed,
        as are all rows if there are too many bitmaps to broadcast.
        """
        if (
            large_files := _filter_large_files(file_sizes)
        ) and bitmaps_df.count() <= positions.MAX_BROADCAST_BITMAPS:
            indexed_df = self._read(large_files, schema).select("*", _position())
            unindexed_df = self._read(file_sizes.keys() - large_files, schema)
            return unindexed_df, *positions.split_by_bitmaps(indexed_df, bitmaps_df)
        empty_df = create_empty_df(self.spark, schema)
        return self._read(file_sizes, schema), empty_df, empty_df

    def _files_in(self, path: str) -> list[str]:
        input_files = (
            self.spark.read.schema("_ int")
            .parquet(path, recursiveFileLookup=True)
            .inputFiles()
        )
        return sorted("/".join(file.split("/")[-3:]) for file in input_files)

    def _commit(
        self,
        df: DataFrame,
        base_manifest: _Listing,
        run: str | None,
        passthrough_df: DataFrame | None = None,
    ) -> None:
        """Write `df` and commit a manifest of the new files plus those in `base_manifest`.

        `passthrough_df` is already clustered by month, so it is written without a shuffle.
        """
        observation = Observation()
        pruning_column = self._mark()
        partition_columns = {MONTH: self._month()}
        partitioned_df = df.withColumns(partition_columns).hint("rebalance", MONTH)
        if passthrough_df is not None:
            partitioned_df = union_by_name(
                partitioned_df, passthrough_df.withColumns(partition_columns)
            )
        sorted_df = (
            partitioned_df.observe(
                observation, collect_set(struct(MONTH, pruning_column)).alias("marks")
            )
            # Sort by date so Parquet statistics let a single-day filter skip most of the month.
            .sortWithinPartitions(MONTH, self.dated_by)
        )
        options = bloom_filter_options(self.keys[0]) | {
            "maxRecordsPerFile": self.rows_per_file
        }

        def write_version(path: str) -> None:
            with session_defaults(self.spark, _SMALL_SPLITS):
                writer = sorted_df.write.options(**options)
                writer.parquet(path, partitionBy=MONTH, compression="zstd")
            pruning_values = {
                month: set(base_manifest.marks[month])
                for month in set(map(_parse_partition_month, base_manifest.files))
            }
            for month, value in observation.get["marks"]:
                pruning_values.setdefault(month, set()).add(value)
            pruning_values = {
                month: sorted(values - {None})
                for month, values in pruning_values.items()
            }
            files = base_manifest.files + self._files_in(path)
            manifest = replace(
                base_manifest, files=files, marks=pruning_values, written=df.schema
            )
            manifest.save(Folder(self.spark, path))

        self.commits.publish(write_version, run)


def _file_name_column() -> Column:
    return substring_index("_metadata.file_path", "/", -3).alias("_file")


def _position() -> Column:
    return positions.position(_file_name_column())


def _filter_large_files(file_sizes: Mapping[str, int]) -> list[str]:
    return [file for file, size in file_sizes.items() if size >= LARGE_FILE_BYTES]


def _parse_partition_month(file: str) -> str:
    return file.split("/")[1].removeprefix(f"{MONTH}=")


class NoticeTable(KeyedTable):
    """Notice fields and segment, keyed by `numero_controle` and partitioned by publication month.

    Null keys are treated as equal. A seed with duplicate keys can be read and labelled, but loads
    reject it until `plans.repair.deduplicate_keys` has quarantined the duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: DataFrame | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        super().__init__(
            spark, path, [KEY], NOTICE_TABLE, PUBLISHED, seed, rows_per_file
        )

    def published_on(self, days: Collection[date]) -> DataFrame:
        """Return the notices published on `days`, reading only the matching month partitions."""
        months = {day.isoformat()[:7] for day in days}
        notices_df = self._read_months(lambda month, _: month in months)
        return notices_df.filter(reduce(or_, map(published_on, days)))

    def closing_between(self, start: str, end: str) -> DataFrame:
        """Return the notices with a deadline from `start` to `end` inclusive, compared as strings.

        The manifest tracks each month's deadline days, so months with no match are pruned.
        """
        notices_df = self._read_months(
            lambda _, days: may_overlap_range(days, start, end)
        )
        return notices_df.filter(col(DEADLINE).between(start, end))

    def require_unique_keys(self, notices: DataFrame | None = None) -> None:
        """Raise DuplicateKeyError if `notices`, or the table by default, has duplicate keys.

        Loads preserve uniqueness, so the table is scanned only when existing data is adopted.
        """
        if notices is None and self.has_unique_keys():
            return
        duplicates_df = find_duplicate_keys(self.read() if notices is None else notices)
        examples = {
            row[KEY]: row.row_count for row in duplicates_df.orderBy(KEY).take(5)
        }
        if examples:
            raise DuplicateKeyError(
                f"repair the notice table first; it repeats keys: {examples}"
            )
        if notices is None:
            self._checked = self._listing()

    def _mark(self) -> Column:
        return day_bucket(col(DEADLINE))
