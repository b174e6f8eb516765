"""Fetch pages into the landing zone and log every request, without loading the table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, struct

from tenderlake.operators.joins import (
    join_null_safe,
    union_by_name,
    with_group_aggregates,
)
from tenderlake.sources.transports import SCAN, SCAN_WINDOW, HttpTransport
from tenderlake.sources.versions import VersionedFolder, digest, make_run_tag


@dataclass(frozen=True)
class Extraction:
    """Persisted log with one row per request: `url`, `http_status`, `scan_failed`, `run_failed`."""

    requests: DataFrame

    @property
    def failed_scans(self) -> DataFrame:
        """Scans that failed on every attempt, each with its last request."""
        last = F.max(struct("attempt", "pagina", "http_status")).alias("last")
        return (
            self.requests.filter("scan_failed")
            .groupBy(*SCAN)
            .agg(last)
            .select(*SCAN, "last.*")
        )


def extract(
    transport: HttpTransport, scans: DataFrame, output: str, run: str | None = None
) -> Extraction:
    """Execute `scans` (e.g. from `transport.scans`), land all responses and log the requests.

    Restarting a `run` skips windows whose scans all completed. The log under `output` then combines
    those windows' earlier requests with the new ones. Changing the endpoint or its parameters
    starts a separate run.
    """
    tag = f"{make_run_tag(run)}.{digest(transport.address)}"
    logs = VersionedFolder(scans.sparkSession, output, "requests")
    retained = []
    if logs.latest(tag):
        previous_log = logs.read(tag)
        failed_windows = (
            previous_log.filter("scan_failed").select(*SCAN_WINDOW).distinct()
        )
        completed_requests = join_null_safe(
            previous_log, failed_windows, SCAN_WINDOW, "left_anti"
        )
        completed_windows = completed_requests.select(*SCAN_WINDOW).distinct()
        scans = join_null_safe(scans, completed_windows, SCAN_WINDOW, "left_anti")
        retained.append(completed_requests.drop("run_failed"))
    with transport.responses(scans) as (responses, failed_scans):
        transport.landing.land(responses)
        failure_flags = failed_scans.select("scan_id", lit(True).alias("scan_failed"))
        new_log = responses.drop("body").join(failure_flags, "scan_id", "left")
        new_log = new_log.fillna({"scan_failed": False})
        requests = with_group_aggregates(
            union_by_name(new_log, *retained),
            "run_id",
            "page_id",
            run_failed=bool_or("scan_failed"),
        )
        return Extraction(logs.save(requests, tag))
