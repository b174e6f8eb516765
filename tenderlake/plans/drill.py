"""Fault injection for verifying a job's crash recovery against real storage."""

import copy
import logging
from collections.abc import Callable

from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


class _InjectedCrash(Exception):
    """Raised to simulate a job crash."""


class _FaultInjectingFolder(VersionedFolder):
    """Fails each commit once, after its data files are written but before its commit marker is."""

    def __init__(self, commits: VersionedFolder) -> None:
        super().__init__(commits.spark, commits.folder.path)
        self.stopped: list[str] = []

    def commit(self, name: str) -> None:
        tag = name.partition("-")[2]
        if tag not in self.stopped:
            self.stopped.append(tag)
            raise _InjectedCrash(name)
        super().commit(name)


def run_with_injected_crashes(
    job: Callable[[NoticeTable], object],
    table: NoticeTable,
    after_stop: Callable[[], object] = lambda: None,
    max_stops: int = 10,
) -> list[str]:
    """Run a job on a table, injecting a crash before each commit and then restarting the job.

    Uncommitted files are left in place. `after_stop` is called after each crash and can inspect the
    state visible to readers. Returns the tags of the interrupted commits. The job must use a fixed
    run name, or it cannot resume.
    """
    faulty_table = copy.copy(table)
    faulty_table.commits = _FaultInjectingFolder(table.commits)
    for _ in range(max_stops + 1):
        try:
            job(faulty_table)
        except _InjectedCrash as crash:
            log.info("stopped before committing %s", crash)
            after_stop()
        else:
            return faulty_table.commits.stopped
    raise RuntimeError(f"the job had not finished after {max_stops} restarts")
