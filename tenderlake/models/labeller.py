"""Label notices by building prompts, calling a model and mapping its replies to segments."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tenderlake.functions.segments import (
    GUIDED_TEMPLATE,
    SEGMENTS,
    build_prompt,
    split_prompt_template,
    resolve_segment,
)
from tenderlake.schema import KEY, LABEL, TEXT

# Optional column passed with a prompt: the number of previous requests for the notice.
QUESTIONS = "questions"


@runtime_checkable
class TextModel(Protocol):
    """Interface for batch inference on prompts, rate-limited to `calls_per_second` if set."""

    calls_per_second: float | None

    def ask(self, prompts: DataFrame, retry: bool) -> DataFrame:
        """Replace each row's `prompt` with `reply`, `error_message` and `calls_made`.

        Failed rows have a null reply and do not affect other rows. If `retry` is set, they are
        retried up to the model's limit.
        """


@runtime_checkable
class PreparableModel(Protocol):
    """A text model that can reduce the cost of requests by preparing for them in advance."""

    def prepared_for(self, notices: DataFrame, num_requests: int) -> TextModel:
        """Return this model prepared for the next `num_requests` requests for each notice.

        `notices` contains each notice's key and its previous request count (`questions`).
        """


@dataclass(frozen=True)
class Labeller:
    """Labels notices using a text model, candidate segments and a prompt template."""

    model: TextModel
    segments: Sequence[str] = SEGMENTS
    template: str = GUIDED_TEMPLATE

    def __post_init__(self) -> None:
        if not isinstance(self.model, TextModel):
            raise ValueError("labelling needs a text model")
        if not self.segments:
            raise ValueError("labelling needs at least one segment")
        split_prompt_template(self.template, self.segments)

    def prepared_for(self, notices: DataFrame, num_requests: int) -> "Labeller":
        """Return a copy with its model prepared, or self if the model is not a `PreparableModel`."""
        if not isinstance(self.model, PreparableModel):
            return self
        return replace(self, model=self.model.prepared_for(notices, num_requests))

    def label(
        self, notices: DataFrame, retry: bool = False, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return one result per notice, with `outcome` ('labelled' or 'error') and `keep` columns.

        Every action on the result calls the model again, so materialize it before use, as the
        jobs in `plans.categorize` do.
        """
        prompt = build_prompt(col(TEXT), self.template, self.segments)
        responses_df = self.model.ask(
            notices.select(KEY, TEXT, *keep, prompt.alias("prompt")), retry
        )
        return responses_df.withColumns(
            {
                "outcome": when(col("reply").isNull(), "error").otherwise("labelled"),
                LABEL: resolve_segment(col("reply"), self.segments),
            }
        )


def require_labeller(labeller: Labeller | None) -> None:
    """Raise ValueError unless `labeller` is a `Labeller`."""
    if not isinstance(labeller, Labeller):
        raise ValueError("labelling needs a Labeller with a text model")
