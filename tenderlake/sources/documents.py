"""Export and read the notice table as JSON Lines suitable for import into a document store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when
from pyspark.sql.types import StringType, StructField, StructType

from tenderlake.functions.dates import extract_year_month
from tenderlake.schema import LABEL, NOTICE_COLUMNS, NOTICE_TABLE, PUBLISHED
from tenderlake.sources.versions import VersionedFolder

MONTH = "publication_month"


def _to_json_document(*columns: str) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def export_documents(notices: DataFrame, path: str) -> str:
    """Write one UTF-8 JSON document per notice, partitioned by publication month.

    Null fields are written as null. A null label is omitted instead, because a document store
    identifies pending notices by the absence of that field. The export supersedes earlier versions
    under `path`. Returns the new version's directory.
    """
    document = when(col(LABEL).isNull(), _to_json_document(*NOTICE_COLUMNS)).otherwise(
        _to_json_document(*NOTICE_COLUMNS, LABEL)
    )
    lines = notices.select(
        document.alias("value"), extract_year_month(col(PUBLISHED)).alias(MONTH)
    )
    exports = VersionedFolder(notices.sparkSession, path)
    return exports.publish(lines.write.partitionBy(MONTH).text).path


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export under `path` with its month column, failing on malformed lines."""
    schema = StructType([*NOTICE_TABLE, StructField(MONTH, StringType())])
    return spark.read.json(
        VersionedFolder(spark, path).require().path, schema, mode="FAILFAST"
    )
