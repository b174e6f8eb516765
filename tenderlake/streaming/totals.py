"""Running aggregates over a stream of normalised records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_timestamp,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    log2,
    struct,
)
from pyspark.sql.types import DateType, DoubleType, StringType

from tenderlake.arguments import validate_count
from tenderlake.functions.dates import day_of
from tenderlake.functions.predicates import is_open
from tenderlake.operators.keys import select_keyed_records
from tenderlake.schema import (
    DEADLINE,
    ESTIMATE,
    KEY,
    METHOD,
    PUBLISHED,
    STATE,
    build_struct,
)
from tenderlake.sources.tables import KeyedTable
from tenderlake.sources.versions import BatchLog, create_empty_df
from tenderlake.sources.workspace import staging
from tenderlake.streaming.job import (
    StreamJob,
    for_each_batch,
    upsert_aggregates,
    deduplicate_stream,
)

_OPEN_NOTICES_SCHEMA = build_struct(
    numero_controle=StringType(),
    closes_on=DateType(),
    uf_sigla=StringType(),
    amount=DoubleType(),
)

# Every finite double is an integer multiple of 2 ** _MIN_EXPONENT.
_MIN_EXPONENT = -1074


def count_publications(
    records: DataFrame, output: str, window_days: int = 1
) -> StreamJob:
    """Keep exact counts of notices, deliveries and late deliveries per publication day and method.

    Each record is exploded into a delivery row and a notice row with a null `record_id`, so a
    single deduplication serves both distinct counts.
    """
    group_cols = ["publication_day", METHOD]
    day = day_of(col(PUBLISHED))
    is_late = datediff(col("received_at").cast("date"), day) > window_days
    exploded_df = (
        select_keyed_records(
            records,
            day.alias("publication_day"),
            METHOD,
            is_late.alias("late"),
            "record_id",
        )
        .dropna(subset="publication_day")
        .withColumn("record_id", explode(array("record_id", lit(None))))
    )
    is_delivery = col("record_id").isNotNull()
    counts_df = (
        deduplicate_stream(exploded_df, [*group_cols, KEY, "record_id"])
        .groupBy(*group_cols)
        .agg(
            count_if(~is_delivery).alias("notices"),
            count_if(is_delivery).alias("deliveries"),
            count_if(is_delivery & col("late")).alias("late_deliveries"),
        )
    )
    return upsert_aggregates(counts_df, group_cols, output)


def track_open_totals(
    records: DataFrame, as_of: datetime, output: str, compact_every: int = 100
) -> StreamJob:
    """Track the count and value of open notices per state, using each notice's latest record.

    A streaming aggregate holds each key's latest snapshot. The notices included in the totals are
    stored in the `open` table under `output`, where each batch looks up only the keys it revises.
    The table is compacted every `compact_every` batches. No Python code runs on the executors.

    Amounts are summed as integer mantissas per binary exponent, so retractions are exact.
    """
    validate_count("compact_every", compact_every, at_least=1)
    spark = records.sparkSession
    open_table = KeyedTable(
        spark, f"{output}/open", [KEY], _OPEN_NOTICES_SCHEMA, "closes_on"
    )
    empty_sums_df = _sum_deltas(
        _compute_deltas(_with_sign(create_empty_df(spark, _OPEN_NOTICES_SCHEMA), 1))
    )
    sums_log = BatchLog(spark, f"{output}/sums", empty_sums_df.schema)
    totals_log = BatchLog(
        spark, f"{output}/totals", _aggregate_by_state(empty_sums_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging() as stage:
            # Streaming state only advances if the batch is computed, so stage replayed batches too.
            staged_df = stage(batch_df)
            run_id = f"batch{batch_id}"
            if open_table.commits.latest(run_id) is None:
                changelog_df = stage(_build_changelog(staged_df, open_table))
                # Save the sums first: updating the table overwrites the rows to be retracted.
                sums_log.save(
                    batch_id,
                    _sum_deltas(
                        _compute_deltas(changelog_df).union(
                            sums_log.read([batch_id - 1])
                        )
                    ),
                )
                inserts_df = changelog_df.filter("sign > 0").drop("sign")
                open_table.update(
                    changelog_df.filter("sign < 0"), lambda _: inserts_df, run_id
                )
        totals_log.save(batch_id, _aggregate_by_state(sums_log.read([batch_id])))
        if (batch_id + 1) % compact_every == 0:
            open_table.compact()

    updates_df = _get_notice_updates(records, as_of)
    return for_each_batch(
        updates_df,
        process_batch,
        output,
        lambda: totals_log.read(totals_log.batch_ids()[-1:]),
    )


def _get_notice_updates(records: DataFrame, as_of: datetime) -> DataFrame:
    """Return notices whose latest record is in this batch. `is_revised` flags keys seen earlier."""
    batch_timestamp = current_timestamp()
    snapshot = struct(
        "record_id",
        "batch",
        is_open(as_of).alias("is_open"),
        day_of(col(DEADLINE)).alias("closes_on"),
        col(STATE).alias("uf_sigla"),
        coalesce(ESTIMATE, lit(0.0)).alias("amount"),
    )
    return (
        select_keyed_records(
            records.withColumn("batch", batch_timestamp),
            "batch",
            snapshot.alias("standing"),
        )
        .groupBy(KEY)
        .agg(
            F.max("standing").alias("latest"),
            (F.min("batch") != F.max("batch")).alias("is_revised"),
        )
        .filter(col("latest.batch") == batch_timestamp)
        .select(KEY, "is_revised", "latest.*")
    )


def _with_sign(notices: DataFrame, sign: int) -> DataFrame:
    return notices.select(*_OPEN_NOTICES_SCHEMA.names, lit(sign).alias("sign"))


def _build_changelog(updates_df: DataFrame, open_table: KeyedTable) -> DataFrame:
    """Return inserts (`sign` 1) and retractions (-1) for the totals. Redeliveries cancel out."""
    existing_df = open_table.look_up(updates_df.filter("is_revised"))
    signed_df = _with_sign(updates_df.filter("is_open"), 1).union(
        _with_sign(existing_df, -1)
    )
    return (
        signed_df.groupBy(*_OPEN_NOTICES_SCHEMA.names)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def _compute_deltas(changelog_df: DataFrame) -> DataFrame:
    # A double has 52 fraction bits. Subtract one more in case log2 rounds up.
    exponent = greatest(floor(log2(F.abs("amount"))) - 53, lit(_MIN_EXPONENT))
    mantissa = (col("amount") / F.pow(2, "exponent")).cast("bigint")
    return changelog_df.withColumn("exponent", exponent.cast("int")).select(
        "uf_sigla",
        "exponent",
        col("sign").alias("notices"),
        (col("sign") * mantissa).alias("mantissa"),
    )


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    sums_df = deltas_df.groupBy("uf_sigla", "exponent").agg(
        F.sum("notices").alias("notices"),
        F.sum(col("mantissa").cast("decimal(38,0)")).alias("mantissa"),
    )
    return sums_df.filter(col("notices") > 0)


def _aggregate_by_state(sums_df: DataFrame) -> DataFrame:
    amount = col("mantissa").cast("double") * F.pow(2, "exponent")
    return sums_df.groupBy("uf_sigla").agg(
        F.sum("notices").alias("open_notices"), F.sum(amount).alias("estimated_total")
    )
