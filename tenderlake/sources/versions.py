"""Atomic, versioned writes on plain files.

Each write goes to a new numbered directory, such as `000003-my_run`, and becomes visible only once
its commit marker exists. Readers therefore never see partial output, a rerun supersedes the earlier
version instead of duplicating it, and uncommitted files from interrupted jobs are ignored. Only
one job may write at a time.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tenderlake.sources.files import Folder

COMMIT_MARKER = "_COMMITTED"


def make_run_tag(run_name: str | None) -> str:
    """Return the validated run name as a version tag, or a new random tag if it is None."""
    if run_name is None:
        return uuid.uuid4().hex[:12]
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", run_name):
        raise ValueError(
            f"a run name may hold only letters, digits, '_', '.' and '-': {run_name!r}"
        )
    return run_name


def digest(*args: object) -> str:
    """Return a short hash of the arguments for use in a run tag."""
    return hashlib.sha256(repr(args).encode()).hexdigest()[:12]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize as an empty relation."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


@dataclass(frozen=True, order=True)
class Version:
    """A single committed write."""

    number: int
    tag: str
    path: str


class VersionedFolder:
    """A directory of numbered versions, each tagged with the run that wrote it."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None) -> None:
        self.spark = spark
        folder = Folder(spark, path)
        self.folder = Folder(spark, folder.child(name)) if name else folder

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return sorted(
            map(self._version, self.folder.names("[0-9]*", holding=COMMIT_MARKER))
        )

    def latest(self, tag: str | None = None) -> Version | None:
        """Return the latest committed version, if any, optionally filtered by run tag."""
        dir_names = self.folder.names(f"[0-9]*-{tag or '*'}")
        for name in sorted(dir_names, key=self._version, reverse=True):
            if tag in (None, self._version(name).tag) and self.folder.has(
                f"{name}/{COMMIT_MARKER}"
            ):
                return self._version(name)
        return None

    def publish(
        self, write_fn: Callable[[str], None], tag: str | None = None
    ) -> Version:
        """Call `write_fn` with the path of a new version, then commit that version."""
        name = f"{self.folder.next_number():06d}-{make_run_tag(tag)}"
        write_fn(self.folder.child(name))
        self.commit(name)
        return self._version(name)

    def commit(self, name: str) -> None:
        """Write the commit marker that makes a fully written version visible."""
        self.folder.write_text(f"{name}/{COMMIT_MARKER}")

    def save(
        self, df: DataFrame, tag: str | None = None, partition_by: str | None = None
    ) -> DataFrame:
        """Publish `df` as a new Parquet version and read it back."""
        version = self.publish(
            lambda path: df.write.parquet(path, partitionBy=partition_by), tag
        )
        return self.read_versions([version], df.schema)

    def save_once(self, build_fn: Callable[[], DataFrame], tag: str) -> DataFrame:
        """Return the run's existing output, or save and return the result of `build_fn`."""
        return self.read(tag) if self.latest(tag) else self.save(build_fn(), tag)

    def read(self, tag: str | None = None) -> DataFrame:
        """Read the latest version, optionally filtered by run tag."""
        return self.spark.read.parquet(self.require(tag).path)

    def require(self, tag: str | None = None) -> Version:
        """Like `latest`, but raise FileNotFoundError if there is no such version."""
        version = self.latest(tag)
        if version is None:
            raise FileNotFoundError(
                f"{self.folder.path} holds no committed {tag or 'version'}"
            )
        return version

    def read_all(self, schema: StructType) -> DataFrame:
        """Read the latest version of every run into one DataFrame."""
        return self.read_versions(
            {version.tag: version for version in self.versions()}.values(), schema
        )

    def read_versions(
        self, versions: Iterable[Version], schema: StructType
    ) -> DataFrame:
        """Read the given versions, returning an empty DataFrame if there are none."""
        paths = [version.path for version in versions]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _version(self, name: str) -> Version:
        number, _, tag = name.partition("-")
        return Version(int(number), tag, self.folder.child(name))


class BatchLog:
    """Streaming output stored in one directory per micro-batch.

    Writing a batch does not list or read the directories of other batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def save(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Commit a batch idempotently and read it back. A replayed batch is not rewritten."""
        if self._batch(batch_id).latest() is None:
            self._batch(batch_id).save(batch_df.select(*self.schema.names))
        return self.read([batch_id])

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs, oldest first."""
        started_ids = sorted(map(int, self.folder.names("[0-9]*")))
        # Batches run sequentially, so only the last one can be uncommitted.
        return (
            started_ids[:-1]
            if started_ids and self._batch(started_ids[-1]).latest() is None
            else started_ids
        )

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the committed rows of the given batches, or of all batches by default."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        versions = filter(
            None, (self._batch(batch_id).latest() for batch_id in batch_ids)
        )
        return VersionedFolder(self.spark, self.folder.path).read_versions(
            versions, self.schema
        )

    def _batch(self, batch_id: int) -> VersionedFolder:
        return VersionedFolder(self.spark, self.folder.path, f"{batch_id:08d}")
