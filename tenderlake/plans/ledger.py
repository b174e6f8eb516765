"""Persist labelling failures so that repeatedly failing notices do not block the queue.

Without the ledger, each run selects the first pending notices by key, so a batch that always fails
is retried every day. The ledger prioritises notices with fewer failures and applies exponential
backoff: a notice that has failed f times is retried after 2 ** f days.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tenderlake.arguments import DEFAULT_LABEL_LIMIT, to_naive_utc
from tenderlake.functions.dates import timestamp_literal, add_days
from tenderlake.models.labeller import QUESTIONS, Labeller
from tenderlake.operators.joins import join_null_safe, union_by_name
from tenderlake.operators.keys import latest_per_key, top_per_group
from tenderlake.schema import KEY, LABEL, TEXT, build_struct, merge_schemas
from tenderlake.sources.files import Folder
from tenderlake.sources.tables import KeyedTable
from tenderlake.sources.versions import Version, VersionedFolder, make_run_tag
from tenderlake.sources.workspace import StageFn, session_defaults, staging

ENTRY_SCHEMA = build_struct(
    numero_controle=StringType(),
    questions=LongType(),
    failures=LongType(),
    last_error=StringType(),
    retry_at=TimestampNTZType(),
    last_run=StringType(),
    asked_at=TimestampNTZType(),
)
ATTEMPT_SCHEMA = merge_schemas(
    ENTRY_SCHEMA,
    build_struct(
        objeto_compra=StringType(),
        reply=StringType(),
        error_message=StringType(),
        calls_made=LongType(),
        outcome=StringType(),
        segmento_mei=StringType(),
    ),
)

_RETRY_STATE_COLUMNS = (QUESTIONS, "failures", "last_error", "retry_at")
_QUEUE_ORDER = ("failures", KEY)


@dataclass(frozen=True)
class LabellingRun:
    """A labelling job run. A `limit` of 0 selects all due notices; a negative one selects none."""

    name: str
    as_of: datetime
    limit: int = DEFAULT_LABEL_LIMIT

    def __post_init__(self) -> None:
        make_run_tag(self.name)

    @classmethod
    def of_each(cls, flow_runs: DataFrame) -> list["LabellingRun"]:
        """Collect the daily flow's logged runs (at most a few per day), sorted and named by ID."""
        limit = coalesce("categorization_limit", lit(DEFAULT_LABEL_LIMIT))
        run_rows = sorted(flow_runs.select("run_id", "as_of", limit).collect())
        return [cls(str(run_id), as_of, limit) for run_id, as_of, limit in run_rows]


class FailureLedger:
    """Track each notice's attempt count, failure count and next retry time.

    A run first saves its `attempts` in a single commit. Each attempt holds the notice's full retry
    state rather than a delta, so merging attempts into `entries` is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.attempts = VersionedFolder(spark, path, "attempts")
        entries_folder = Folder(spark, path).child("entries")
        self.entries = KeyedTable(
            spark, entries_folder, [KEY], ENTRY_SCHEMA, "asked_at"
        )

    def read(self) -> DataFrame:
        """Return one `ENTRY_SCHEMA` row per notice attempted by a completed run."""
        return self.entries.read()

    def attempts_in(self, versions: Sequence[Version]) -> DataFrame:
        """Read the attempts of the given saved runs using `ATTEMPT_SCHEMA`."""
        return self.attempts.read_versions(versions, ATTEMPT_SCHEMA)

    def unfolded(self) -> list[Version]:
        """Return the saved runs that have not been merged into `entries` yet."""
        last_commit = self.entries.commits.latest()
        return [
            run
            for run in self.attempts.versions()
            if not last_commit or run.number > int(last_commit.tag)
        ]

    def fold(self, versions: Sequence[Version]) -> None:
        """Upsert each notice's latest retry state from the given unmerged runs into `entries`."""
        attempts = self.attempts_in(versions).select(*ENTRY_SCHEMA.names)
        self.entries.update(
            attempts, lambda _: _latest_retry_states(attempts), str(versions[-1].number)
        )

    def queue(self, pending: DataFrame, runs: Sequence[LabellingRun]) -> DataFrame:
        """Return the `pending` notices that the runs could select, with their retry state."""
        entries = self.read().select(KEY, *_RETRY_STATE_COLUMNS)
        backlog = join_null_safe(pending, entries, [KEY], "left")
        return _filter_run_candidates(
            backlog.fillna({QUESTIONS: 0, "failures": 0}), runs
        )

    def ask(
        self, queue: DataFrame, runs: Sequence[LabellingRun], labeller: Labeller
    ) -> None:
        """Label each run's batch from the queue left by previous runs, and save the attempts.

        Only an unlimited run needs the full queue. Limited runs use just their candidate notices,
        and consecutive limited runs prepare the model once for their shared candidates.
        """
        run_groups = [
            list(run_group)
            for _, run_group in groupby(runs, lambda run: run.limit == 0)
        ]
        saved_versions = []
        with staging() as stage:
            for run_group in run_groups:
                if saved_versions:
                    queue, saved_versions = (
                        stage(self._left_by(saved_versions, queue)),
                        [],
                    )
                candidates, group_labeller = queue, labeller
                if run_group[0].limit != 0 and len(runs) > 1:
                    candidates = _stage_candidates(
                        _filter_run_candidates(queue, run_group), run_group, stage
                    )
                    group_labeller = (
                        labeller.prepared_for(candidates, len(run_group))
                        if len(run_group) > 1
                        else labeller
                    )
                for run in run_group:
                    attempts = _attempts(
                        self._left_by(saved_versions, candidates), run, group_labeller
                    )
                    saved_versions.append(
                        self.attempts.publish(attempts.write.parquet, run.name)
                    )

    def _left_by(
        self, saved_versions: Sequence[Version], queue: DataFrame
    ) -> DataFrame:
        """Apply saved attempts to the queue. With few attempts, the queue is not shuffled."""
        if not saved_versions:
            return queue
        attempts = self.attempts_in(saved_versions)
        failed = (
            _latest_retry_states(attempts).filter(isnull(LABEL)).select(*queue.columns)
        )
        return join_null_safe(queue, attempts.select(KEY), [KEY], "left_anti").union(
            failed
        )


def _filter_run_candidates(queue: DataFrame, runs: Sequence[LabellingRun]) -> DataFrame:
    due = queue.filter(_is_due(max(to_naive_utc(run.as_of) for run in runs)))
    if any(run.limit == 0 for run in runs):
        return due
    # Notices already due at the earliest run can be capped at the runs' combined limit.
    is_due_at_start = _is_due(min(to_naive_utc(run.as_of) for run in runs))
    candidates = _take_next_batch(due.filter(is_due_at_start), _total_run_limit(runs))
    return (
        candidates.union(due.filter(~is_due_at_start)) if len(runs) > 1 else candidates
    )


def _stage_candidates(
    candidates: DataFrame, runs: Sequence[LabellingRun], stage: StageFn
) -> DataFrame:
    """Stage a subset of the queue that scales with the run limits rather than the backlog size.

    Notices sharing a `retry_at` become due together, so each group is capped at the combined limit.
    """
    total_limit = _total_run_limit(runs)
    limit_pushdown_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(total_limit)
    }
    with session_defaults(candidates.sparkSession, limit_pushdown_conf):
        return stage(
            top_per_group(
                candidates, ["retry_at"], _QUEUE_ORDER, total_limit, "_n"
            ).drop("_n")
        )


def _total_run_limit(runs: Sequence[LabellingRun]) -> int:
    return min(sum(max(run.limit, 0) for run in runs), 2**31 - 1)


def _attempts(queue: DataFrame, run: LabellingRun, labeller: Labeller) -> DataFrame:
    """Label one run's batch and return the results with each notice's updated retry state."""
    due = queue.filter(_is_due(run.as_of)).select(KEY, TEXT, *_RETRY_STATE_COLUMNS)
    batch = _take_next_batch(due, max(run.limit, 0)) if run.limit else due
    now = timestamp_literal(run.as_of)
    has_failed = isnull(LABEL)
    failures = col("failures") + has_failed.cast("int")
    retry_state = {
        QUESTIONS: col(QUESTIONS) + 1,
        "failures": failures,
        "last_error": coalesce("error_message", "last_error"),
        "retry_at": when(has_failed, add_days(now, F.pow(2, failures).cast("int"))),
        "last_run": lit(run.name),
        "asked_at": now,
    }
    return (
        labeller.label(batch, keep=_RETRY_STATE_COLUMNS)
        .withColumns(retry_state)
        .to(ATTEMPT_SCHEMA)
    )


def _is_due(as_of: datetime) -> Column:
    return isnull("retry_at") | (col("retry_at") <= timestamp_literal(as_of))


def _take_next_batch(notices: DataFrame, limit: int) -> DataFrame:
    return notices.orderBy(*_QUEUE_ORDER).limit(min(limit, 2**31 - 1))


def _latest_retry_states(attempts: DataFrame) -> DataFrame:
    return latest_per_key(attempts, arrival=[QUESTIONS])
