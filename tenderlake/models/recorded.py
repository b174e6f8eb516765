"""A text model that replays a log of earlier calls."""

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from tenderlake.models.labeller import QUESTIONS
from tenderlake.operators.joins import with_group_aggregates
from tenderlake.operators.keys import (
    NULL_SAFE_KEY,
    earliest_per_key,
    with_null_safe_key,
)
from tenderlake.operators.slices import SlicedOrdering
from tenderlake.sources.workspace import materialize


@dataclass(frozen=True)
class RecordedModel:
    """Serves the nth request for a notice from its nth entry in `calls`, ordered by `call_id`.

    A request is treated as the first unless its `questions` column gives a previous request count.

    With `retry`, calls are replayed until the first success or until none remain for the notice.
    This uses an aggregation, so the number of passes does not grow with the number of failures.
    """

    calls: DataFrame
    _next_calls: DataFrame | None = field(default=None, kw_only=True)
    calls_per_second = None

    def prepared_for(self, notices: DataFrame, num_requests: int) -> "RecordedModel":
        """Prefetch the notices' next calls in one pass, so `ask` does not rescan the log."""
        request_counts_df = with_null_safe_key(notices).selectExpr(
            f"{NULL_SAFE_KEY} AS _asked", f"{QUESTIONS} AS _earlier"
        )
        call_offset = col(QUESTIONS) - col("_earlier")
        join_condition = (col(NULL_SAFE_KEY) == col("_asked")) & call_offset.between(
            0, num_requests - 1
        )
        next_calls_df = self._numbered_calls.join(
            request_counts_df, join_condition, "left_semi"
        )
        return replace(self, _next_calls=materialize(next_calls_df))

    def ask(self, prompts: DataFrame, retry: bool = False) -> DataFrame:
        if QUESTIONS in prompts.columns and not retry:
            join_keys = [NULL_SAFE_KEY, QUESTIONS]
            responses_df = self._next_calls
            if responses_df is None:
                # Prefilter the log: a left join cannot broadcast the prompts and would shuffle it all.
                responses_df = self._numbered_calls.join(
                    with_null_safe_key(prompts).select(*join_keys),
                    join_keys,
                    "left_semi",
                )
        else:
            calls_df = self._calls().join(
                with_null_safe_key(prompts).select(NULL_SAFE_KEY),
                NULL_SAFE_KEY,
                "left_semi",
            )
            join_keys = [NULL_SAFE_KEY]
            responses_df = (
                _replay_until_success(calls_df)
                if retry
                else _replay_first_call(calls_df)
            )
        error_message = coalesce("error_message", lit("no reply"))
        return (
            with_null_safe_key(prompts)
            .join(responses_df, join_keys, "left")
            .withColumns(
                {
                    "error_message": when(col("reply").isNull(), error_message),
                    "calls_made": coalesce("calls_made", lit(0)).cast("bigint"),
                }
            )
            .drop(NULL_SAFE_KEY, "prompt", "call_id")
        )

    def _calls(self) -> DataFrame:
        return with_null_safe_key(self.calls).select(
            NULL_SAFE_KEY, "call_id", "reply", "error_message"
        )

    @cached_property
    def _numbered_calls(self) -> DataFrame:
        calls_df = self._calls()
        numbered_df = SlicedOrdering(calls_df, ["call_id"], NULL_SAFE_KEY).annotate(
            calls_df.distinct()
        )
        call_index = (col("position") - 1).alias(QUESTIONS)
        return materialize(
            numbered_df.select(
                *calls_df.columns, call_index, lit(1).alias("calls_made")
            )
        )


def _replay_first_call(calls_df: DataFrame) -> DataFrame:
    return earliest_per_key(calls_df, NULL_SAFE_KEY, "call_id").withColumn(
        "calls_made", lit(1)
    )


def _replay_until_success(calls_df: DataFrame) -> DataFrame:
    first_success_id = F.min(when(col("reply").isNotNull(), col("call_id")))
    return (
        with_group_aggregates(
            calls_df.distinct(),
            NULL_SAFE_KEY,
            "call_id",
            first_success=first_success_id,
        )
        .filter(col("call_id") <= coalesce("first_success", "call_id"))
        .groupBy(NULL_SAFE_KEY)
        .agg(
            F.max("reply").alias("reply"),
            max_by("error_message", "call_id").alias("error_message"),
            count("*").alias("calls_made"),
        )
    )
