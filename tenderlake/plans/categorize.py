"""Classify pending notices into business segments using a text model.

Model responses are persisted before use, so reading a result never calls the model. A run that is
interrupted before committing its labels reuses the saved responses instead of paying for new calls.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, explode, lit, when
from pyspark.sql.types import StringType

from tenderlake.arguments import DEFAULT_LABEL_LIMIT, validate_count, to_naive_utc
from tenderlake.functions.predicates import is_pending
from tenderlake.functions.segments import SEGMENTS, resolve_segment
from tenderlake.models.labeller import Labeller, require_labeller
from tenderlake.operators.joins import join_null_safe
from tenderlake.operators.keys import latest_per_key
from tenderlake.operators.merge import fill_missing_labels, overwrite_labels
from tenderlake.operators.slices import with_rank
from tenderlake.plans.ledger import FailureLedger, LabellingRun
from tenderlake.schema import KEY, LABEL, TEXT
from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.versions import VersionedFolder, make_run_tag
from tenderlake.sources.workspace import staged

# Default checkpoint interval for a rate-limited model. Bounds the work a backlog job can lose.
STEP_SECONDS = 600


@dataclass(frozen=True)
class Labelling:
    """Persisted results of a labelling job, with one row per processed notice."""

    answers: DataFrame

    @property
    def failures(self) -> DataFrame:
        """Notices that remain pending, each with its last error."""
        failed = self.answers.filter(col(LABEL).isNull())
        return failed.select(KEY, TEXT, "error_message", "calls_made")

    @property
    def summary(self) -> DataFrame:
        """A single row with the counts of processed, labelled and failed notices."""
        return self.answers.agg(*_count_aggregates())


def pending_notices(notices: DataFrame, limit: int = 0) -> DataFrame:
    """Return the key and text of the first `limit` pending notices by key (0 means no limit)."""
    validate_count("limit", limit)
    pending = notices.filter(is_pending()).select(KEY, TEXT)
    return pending.orderBy(KEY, TEXT).limit(limit) if limit else pending


def classify(
    notices: DataFrame,
    labeller: Labeller,
    output: str,
    limit: int = 0,
    run: str | None = None,
) -> Labelling:
    """Call the model once per pending notice and save the responses under `output`."""
    require_labeller(labeller)
    batch = pending_notices(notices, limit)
    responses_folder = VersionedFolder(notices.sparkSession, output, "answers")
    tag = make_run_tag(run)
    if responses_folder.latest(tag):
        return Labelling(responses_folder.read(tag))
    with staged(batch) as staged_batch:
        return Labelling(responses_folder.save(labeller.label(staged_batch), tag))


def categorize(
    table: NoticeTable,
    labeller: Labeller,
    output: str,
    limit: int = DEFAULT_LABEL_LIMIT,
    run: str | None = None,
    ledger: FailureLedger | None = None,
    as_of: datetime | None = None,
) -> Labelling:
    """Label one batch of pending notices in the table. Failed notices remain pending.

    Notices are selected in key order. With a `ledger`, the batch is instead the notices with the
    fewest failures among those whose retry backoff has expired at `as_of`.
    """
    validate_count("limit", limit)
    tag = f"{make_run_tag(run)}.labels{limit}"
    if ledger is not None:
        runs = [LabellingRun(tag, to_naive_utc(as_of), limit)]
        return categorize_runs(table, labeller, ledger, runs, output)
    labelling = classify(table.read(), labeller, output, limit, tag)
    _commit_labels(table, labelling.answers, tag)
    return labelling


def categorize_runs(
    table: NoticeTable,
    labeller: Labeller,
    ledger: FailureLedger,
    runs: Sequence[LabellingRun],
    output: str,
    runs_per_commit: int = 30,
) -> Labelling:
    """Label one batch per run, in order, accounting for the labels and failures of earlier runs.

    Each run's responses are saved to the ledger immediately, and a run with saved responses is
    never re-executed. Labels and ledger entries are committed every `runs_per_commit` runs.
    Uncommitted results from an interrupted job are committed first. Per-run counts are written
    under `output`.
    """
    require_labeller(labeller)
    validate_count("runs_per_commit", runs_per_commit, at_least=1)
    names = [run.name for run in runs]
    reports = VersionedFolder(table.spark, output, "run_counts")
    if len(set(names)) < len(names):
        raise ValueError("each labelling run needs a name of its own")
    table.require_unique_keys()

    def commit_pending_attempts() -> None:
        if pending_versions := ledger.unfolded():
            _commit_labels(
                table, ledger.attempts_in(pending_versions), pending_versions[-1].tag
            )
            ledger.fold(pending_versions)

    commit_pending_attempts()
    completed = {version.tag for version in ledger.attempts.versions()}
    for run_batch in batched(
        (run for run in runs if run.name not in completed), runs_per_commit
    ):
        with staged(ledger.queue(pending_notices(table.read()), run_batch)) as queue:
            ledger.ask(queue, run_batch, labeller)
        commit_pending_attempts()
    responses = ledger.attempts_in(
        [v for v in ledger.attempts.versions() if v.tag in names]
    )
    run_col = explode(lit(names).cast("array<string>")).alias("run")
    run_counts = responses.groupBy(col("last_run").alias("run")).agg(
        *_count_aggregates()
    )
    reports.save(
        table.spark.range(1).select(run_col).join(run_counts, "run", "left").fillna(0)
    )
    return Labelling(responses)


def work_off_backlog(
    table: NoticeTable,
    labeller: Labeller,
    output: str,
    notices_per_step: int = 0,
    run: str | None = None,
    steps_per_commit: int = 100,
) -> Labelling:
    """Label all pending notices, retrying failures up to the model's retry limit.

    Pending notices are snapshotted once and processed in steps, with responses checkpointed after
    each step. If `notices_per_step` is 0, a step covers ten minutes of calls to a rate-limited
    model, or the whole backlog if there is no rate limit. Labels are committed to the table every
    `steps_per_commit` steps and at the end. `outcome` is 'labelled' or 'set_aside'.

    Restarting the same `run` resumes from its last checkpoint. A different run first commits any
    uncommitted responses from the previous one.
    """
    require_labeller(labeller)
    validate_count("notices_per_step", notices_per_step)
    validate_count("steps_per_commit", steps_per_commit, at_least=1)
    tag = make_run_tag(run)
    snapshots = VersionedFolder(table.spark, output, "backlog")
    step_size = notices_per_step or math.ceil(
        STEP_SECONDS * (labeller.model.calls_per_second or 0)
    )

    def get_checkpoint_folder(run_tag: str) -> VersionedFolder:
        return VersionedFolder(table.spark, output, f"backlog_answers/run-{run_tag}")

    def commit_recent_steps(run_tag: str) -> None:
        if steps := get_checkpoint_folder(run_tag).versions():
            responses = table.spark.read.parquet(
                *(step.path for step in steps[-steps_per_commit:])
            )
            _commit_labels(table, responses, f"{run_tag}.backlog{len(steps)}")

    def build_backlog() -> DataFrame:
        pending = pending_notices(table.read())
        if not step_size:
            return pending.withColumn("step", lit(1))
        ranked = with_rank(pending, [KEY], "place")
        return ranked.select(KEY, TEXT, ceil(col("place") / step_size).alias("step"))

    if (latest_snapshot := snapshots.latest()) and latest_snapshot.tag != tag:
        commit_recent_steps(latest_snapshot.tag)
    # A resumed run keeps the steps in its saved snapshot, regardless of the current step size.
    has_steps = step_size or snapshots.latest(tag)
    pending = snapshots.save_once(build_backlog, tag)
    checkpoints = get_checkpoint_folder(tag)
    last_step = (pending.agg(F.max("step")).first()[0] or 1) if has_steps else 1
    for step in range(max(1, len(checkpoints.versions())), last_step + 1):
        if not checkpoints.latest(f"step{step}"):
            checkpoints.save(
                labeller.label(pending.filter(col("step") == step), retry=True),
                f"step{step}",
            )
        if step % steps_per_commit == 0 or step == last_step:
            commit_recent_steps(tag)
    return Labelling(
        checkpoints.read_all(checkpoints.read().schema).replace(
            "error", "set_aside", "outcome"
        )
    )


def write_back_replies(
    table: NoticeTable,
    calls: DataFrame,
    segments: Sequence[str] = SEGMENTS,
    run: str | None = None,
) -> DataFrame:
    """Set each notice's label from its latest successful call, overwriting any existing label.

    Responses for unknown keys are ignored, and failed calls never clear a label. Only files that
    contain a matching notice are rewritten. Returns the full table with a `previous_label` column.
    """
    latest = latest_per_key(calls.filter(col("reply").isNotNull()), arrival=["call_id"])
    labels = latest.select(KEY, resolve_segment(col("reply"), segments).alias(LABEL))
    # Audit values persist across commits, so tag the ones written by this commit.
    tag = make_run_tag(None)
    with staged(labels) as batch:
        table.update(
            batch, lambda stored: overwrite_labels(stored, batch, tag), run, unique=True
        )
    updated = table.read(previous_label=StringType(), relabelled_in=StringType())
    previous_label = when(col("relabelled_in") == tag, col("previous_label"))
    updated = updated.withColumn("previous_label", previous_label.otherwise(col(LABEL)))
    return updated.drop("relabelled_in")


def store_labels(table: NoticeTable, labels: DataFrame, run: str | None = None) -> None:
    """Apply reused or learned labels to pending notices without calling the model.

    `labels` must have the key and `segmento_mei` columns. Null labels and already labelled notices
    are skipped.
    """
    matched = join_null_safe(
        pending_notices(table.read()), labels.select(KEY, LABEL), [KEY]
    )
    with staged(matched) as batch:
        _commit_labels(table, batch, make_run_tag(run))


def _count_aggregates() -> list[Column]:
    return [
        count("*").alias("total_processados"),
        count(LABEL).alias("categorizados"),
        count_if(col(LABEL).isNull()).alias("erros"),
    ]


def _commit_labels(table: NoticeTable, responses: DataFrame, tag: str) -> None:
    """Rewrite the files containing newly labelled notices, unless `tag` is already committed."""
    if tag not in table.runs():
        labels = responses.dropna(subset=LABEL)
        table.update(
            labels, lambda stored: fill_missing_labels(stored, labels), tag, unique=True
        )
