"""Streaming jobs that process each notice once on arrival. All jobs take normalised records."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StringType, StructType

from tenderlake.arguments import DEFAULT_ALERT_DAYS, validate_count
from tenderlake.functions.dates import add_days, format_timestamp_seconds
from tenderlake.models.labeller import Labeller, require_labeller
from tenderlake.operators.joins import union_by_name
from tenderlake.operators.keys import select_keyed_records
from tenderlake.operators.lookup import look_up
from tenderlake.operators.normalize import project
from tenderlake.plans.alerts import ALERT_FIELDS
from tenderlake.schema import DEADLINE, KEY, LABEL, TEXT, build_struct
from tenderlake.sources.versions import BatchLog
from tenderlake.sources.workspace import staged
from tenderlake.streaming.job import StreamJob, for_each_batch, deduplicate_stream

_OUTCOME_SCHEMA = build_struct(
    numero_controle=StringType(),
    outcome=StringType(),
    segmento_mei=StringType(),
    error_message=StringType(),
)


def _process_new_keys(
    records: DataFrame,
    stored: DataFrame,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    schema: StructType,
    output: str,
) -> StreamJob:
    """Append `transform(first records of new keys, matching stored notices)` per micro-batch.

    The state store holds each key's lowest `record_id`, but no text. A key is new while its first
    and last batch timestamps are equal. Unlike streaming deduplication, which keeps an arbitrary
    row from a batch, this keeps the lowest ID and pre-aggregates hot keys before the shuffle. Full
    records bypass the state store, and each batch semi-joins them to the IDs the aggregate emits.
    """
    log = BatchLog(records.sparkSession, f"{output}/rows", schema)
    first_ids_df = (
        records.withColumn("batch", current_timestamp())
        .groupBy(KEY)
        .agg(
            F.min("record_id").alias("first_id"),
            (F.min("batch") == F.max("batch")).alias("new"),
        )
        .filter("new")
        .select("first_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            ids_df = staged_df.select(col("first_id").alias("record_id")).dropna()
            new_df = (
                staged_df.drop("first_id")
                .join(ids_df, "record_id", "left_semi")
                .distinct()
            )
            log.save(batch_id, transform(new_df, look_up(stored, new_df)))

    return for_each_batch(
        union_by_name(records, first_ids_df), process_batch, output, log.read
    )


def announce_new_notices(
    records: DataFrame, stored: DataFrame, output: str
) -> StreamJob:
    """Emit the first record of each key that is not in `stored`, exactly once."""
    arrivals_df = select_keyed_records(
        records, "record_id", "received_at", TEXT, DEADLINE
    )

    def exclude_existing(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return new_df.join(existing_df, KEY, "left_anti")

    return _process_new_keys(
        arrivals_df, stored, exclude_existing, arrivals_df.schema, output
    )


def label_on_arrival(
    records: DataFrame, stored: DataFrame, labeller: Labeller, output: str
) -> StreamJob:
    """Resolve each key's label when its first record with non-null text arrives.

    If `stored` already has a label, `outcome` is 'kept' and the model is not called. Otherwise the
    model is called in that batch only, and `outcome` is 'labelled' or 'error'.
    """
    require_labeller(labeller)
    texts_df = select_keyed_records(records, "record_id", TEXT).dropna()

    def resolve_labels(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        labels_df = (
            existing_df.dropna(subset=LABEL).groupBy(KEY).agg(F.min(LABEL).alias(LABEL))
        )
        labelled_df = new_df.join(labels_df, KEY).withColumn("outcome", lit("kept"))
        return union_by_name(
            labelled_df, labeller.label(new_df.join(labels_df, KEY, "left_anti"))
        )

    return _process_new_keys(texts_df, stored, resolve_labels, _OUTCOME_SCHEMA, output)


def alert_on_arrival(
    records: DataFrame, output: str, days: int = DEFAULT_ALERT_DAYS
) -> StreamJob:
    """Append an alert when a record's deadline is within `days` of its arrival.

    Alerts are deduplicated by key and deadline: a new deadline alerts again, a redelivery does not.
    """
    validate_count("days", days)
    spark = records.sparkSession
    path = f"{output}/alerts"
    received_at = col("received_at")
    cutoff = add_days(received_at, days)
    closes_soon = col(DEADLINE).between(
        format_timestamp_seconds(received_at), format_timestamp_seconds(cutoff)
    )
    alerts_df = deduplicate_stream(
        project(records.filter(closes_soon), *ALERT_FIELDS), [KEY, DEADLINE]
    )
    writer = alerts_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, writer, output, lambda: spark.read.schema(alerts_df.schema).parquet(path)
    )
