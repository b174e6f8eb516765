"""Streaming ingestion of landed pages into the notice table."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from tenderlake.arguments import validate_count
from tenderlake.fieldmap import FieldMap
from tenderlake.plans.ingest import DEFAULT_FIELD_MAP, load_pages
from tenderlake.sources.files import Folder
from tenderlake.sources.landing import PageLanding
from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.versions import VersionedFolder
from tenderlake.streaming.job import StreamJob, for_each_batch

DELIVERIES_PER_BATCH = 4


def ingest_stream(
    landing: PageLanding,
    table: NoticeTable,
    output: str,
    field_map: FieldMap = DEFAULT_FIELD_MAP,
    deliveries_per_batch: int = DELIVERIES_PER_BATCH,
) -> StreamJob:
    """Upsert deliveries into the table as they land, and write scan reports under `output`.

    A backlog is loaded in landing order, in micro-batches of whole deliveries, so an interruption
    loses at most one batch of work. Upserts are idempotent, so replaying the latest batch is safe.
    They also preserve key uniqueness, so the table is validated once up front, not per batch.
    """
    validate_count("deliveries_per_batch", deliveries_per_batch, at_least=1)
    reports = VersionedFolder(table.spark, output, "scans")
    offsets = Folder(table.spark, f"{output}/delivery_offsets")
    table.widen(field_map.table_schema())
    table.require_unique_keys()

    def process_batch(_: DataFrame, batch_id: int) -> None:
        if delivery_ids := _get_batch_deliveries(
            batch_id, landing, offsets, deliveries_per_batch
        ):
            load_pages(
                landing.read(delivery_ids),
                table,
                reports,
                f"batch{batch_id}",
                field_map,
            )

    return for_each_batch(
        landing.arrivals(deliveries_per_batch), process_batch, output, table.read
    )


def _get_batch_deliveries(
    batch_id: int, landing: PageLanding, offsets: Folder, limit: int
) -> list[int]:
    """Return the next delivery IDs after the previous batch's offset. A replay gets the same IDs.

    Spark discovers deliveries by file modification time, which copying can reorder. The file source
    therefore only triggers a batch, and the end offset (its last delivery ID) is persisted here.
    """

    def read_offsets(target_batch_id: int) -> list[int]:
        return [
            int(name.partition("-")[2])
            for name in offsets.names(f"{target_batch_id:08d}-*")
        ]

    start_offset = max(read_offsets(batch_id - 1), default=0)
    pending_ids = [
        delivery_id
        for delivery_id in landing.deliveries()
        if delivery_id > start_offset
    ]
    if not read_offsets(batch_id):
        offsets.write_text(
            f"{batch_id:08d}-{max(pending_ids[:limit], default=start_offset):06d}"
        )
    (end_offset,) = read_offsets(batch_id)
    return [delivery_id for delivery_id in pending_ids if delivery_id <= end_offset]


def replay_archive(
    archive: DataFrame,
    landing: PageLanding,
    table: NoticeTable,
    output: str,
    deliveries: int,
    deliveries_per_start: int = 2,
) -> DataFrame:
    """Replay archived pages through the stream in similarly sized deliveries, and return the table.

    Each delivery is one micro-batch. The stream starts each time `deliveries_per_start` deliveries
    have landed and stops once they are processed. Runs that have already landed are skipped, so an
    interrupted replay is safe to rerun.
    """
    validate_count("deliveries", deliveries, at_least=1)
    validate_count("deliveries_per_start", deliveries_per_start, at_least=1)
    job = ingest_stream(landing, table, output, deliveries_per_batch=1)
    quantiles = [(i + 1) / deliveries for i in range(deliveries)]
    last_run_id = landing.last_run_id()
    upper_bounds = archive.agg(percentile_approx("run_id", quantiles)).first()[0] or ()
    for chunk in batched(sorted(set(upper_bounds)), deliveries_per_start):
        for upper_bound in chunk:
            if last_run_id is None or last_run_id < upper_bound:
                pages_df = archive.filter(col("run_id") <= upper_bound)
                landing.land(
                    pages_df
                    if last_run_id is None
                    else pages_df.filter(col("run_id") > last_run_id)
                )
                last_run_id = upper_bound
        job.catch_up()
    return job.result()
