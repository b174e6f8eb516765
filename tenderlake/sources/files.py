"""Directory operations for any Hadoop-compatible file system that Spark can access."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its age.

    By default, Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "1000000d")


class Folder:
    """A directory on cluster storage. No operation deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not isinstance(path, str) or not path.strip():
            raise ValueError(f"a folder needs a path, not {path!r}")
        if set(path) & set("*?[]{}"):
            raise ValueError(f"{path} would be read as a pattern and not as one folder")
        self.spark = spark
        self.path = path.rstrip("/")

    def child(self, name: str) -> str:
        """Return the full path of a child entry."""
        return f"{self.path}/{name}"

    def names(self, pattern: str, holding: str | None = None) -> list[str]:
        """List children matching a glob, optionally only those containing the file `holding`."""
        fs, glob = resolve_hadoop_path(
            self.spark, self.child(f"{pattern}/{holding}" if holding else pattern)
        )
        matches = [status.getPath() for status in fs.globStatus(glob) or ()]
        return sorted(
            (path.getParent() if holding else path).getName() for path in matches
        )

    def require_only_numbered(self) -> None:
        """Raise ValueError if the path contains other data, which numbered versions would hide."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        if fs.isFile(hadoop_path) or self.names("[!0-9_.]*"):
            raise ValueError(
                f"{self.path} is in use for something other than numbered versions"
            )

    def next_number(self) -> int:
        """Return the highest numeric prefix among the child names, plus one."""
        return 1 + max(
            (int(name.partition("-")[0]) for name in self.names("[0-9]*")), default=0
        )

    def has(self, name: str) -> bool:
        """Return whether a child entry exists."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.child(name))
        return fs.exists(hadoop_path)

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.child(name))
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.child(name))
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a child entry, failing if the target already exists."""
        fs, source = resolve_hadoop_path(self.spark, self.child(name))
        _, target = resolve_hadoop_path(self.spark, self.child(new_name))
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")
