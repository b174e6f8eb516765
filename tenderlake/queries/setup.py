"""Shared parameters and inputs for the predefined queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tenderlake.functions.segments import SHORT_TEMPLATE
from tenderlake.models.labeller import Labeller
from tenderlake.models.recorded import RecordedModel
from tenderlake.operators.normalize import normalize
from tenderlake.plans.repair import deduplicate_keys
from tenderlake.sources.dataset import Dataset
from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.transports import RecordedTransport
from tenderlake.sources.workspace import make_temp_path

AS_OF = datetime(2026, 4, 6, 12)


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """Read the notices stored by previous loads."""
    return Dataset(spark, folder).read("stored_notices")


def read_raw_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw notice records from the landing table."""
    return Dataset(spark, folder).read("raw_notices")


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Read and normalize the raw records. Unused columns are pruned from the scan."""
    return normalize(read_raw_notices(spark, folder))


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw API pages from the landing table."""
    return Dataset(spark, folder).read("api_pages")


def calls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text model's call log."""
    return Dataset(spark, folder).read("model_replies")


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the parameters of each daily flow run."""
    return Dataset(spark, folder).read("flow_runs")


def segments(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Return the business segments in match priority order."""
    return Dataset(spark, folder).segments()


def create_recorded_transport(spark: SparkSession, folder: str) -> RecordedTransport:
    """Create a transport that replays the recorded API pages."""
    return RecordedTransport(pages(spark, folder))


def create_recorded_labeller(spark: SparkSession, folder: str) -> Labeller:
    """Create a labeller that replays the logged model calls."""
    return Labeller(
        RecordedModel(calls(spark, folder)), segments(spark, folder), SHORT_TEMPLATE
    )


def create_seeded_table(spark: SparkSession, folder: str) -> tuple[NoticeTable, str]:
    """Return a writable table seeded with the stored notices, and a job output directory."""
    output_dir = make_temp_path(spark, "job")
    return (
        NoticeTable(spark, f"{output_dir}/notices", stored(spark, folder)),
        output_dir,
    )


def create_committed_table(spark: SparkSession, folder: str) -> NoticeTable:
    """Commit the stored notices unchanged to a new table so that reads can skip files."""
    table, _ = create_seeded_table(spark, folder)
    table.replace(table.read())
    return table


def create_deduplicated_table(
    spark: SparkSession, folder: str
) -> tuple[NoticeTable, str]:
    """Like `create_seeded_table`, but deduplicated, since loads require one row per key.

    The removed duplicates are written to a separate directory.
    """
    table, output_dir = create_seeded_table(spark, folder)
    deduplicate_keys(stored(spark, folder), table, output_dir)
    return table, output_dir
