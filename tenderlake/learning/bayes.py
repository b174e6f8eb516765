"""A naive Bayes text classifier implemented as one aggregation and one join.

The model counts notices per word and segment. Feature hashing bounds the model size regardless of
the vocabulary size. A notice names its main item first, so a word's weight decays with the
position of its first occurrence.

Rows have a `fold` column, and each fold has its own model. A single pass therefore trains or
applies all the models of a cross-validation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    get,
    isnull,
    lit,
    log,
    pmod,
    posexplode_outer,
    transform,
    when,
    zip_with,
)

from tenderlake.functions.numbers import array_sum, total
from tenderlake.functions.segments import FALLBACK_SEGMENT
from tenderlake.functions.text import words
from tenderlake.schema import LABEL, TEXT
from tenderlake.sources.workspace import materialize

FEATURES = 2**18
MIN_WORD_LENGTH = 3

# SMOOTHING and POSITION_DECAY were tuned by cross-validation on the training set.
# Pseudo-count added to each word, split across segments according to the class priors.
SMOOTHING = 3.0

# The word at zero-based position n has weight 1 / (1 + n * POSITION_DECAY).
POSITION_DECAY = 0.25

# Maximum number of weights to broadcast for the most frequent words (32 MiB).
MAX_BROADCAST_WEIGHTS = 2**22

# Sentinel feature added to every training notice. Its counts give the segment sizes.
_EVERY_NOTICE = -1


def _extract_features() -> Column:
    hashed = transform(
        words(col(TEXT), min_length=MIN_WORD_LENGTH),
        lambda word: pmod(F.hash(word), lit(FEATURES)),
    )
    return array_distinct(hashed)


def train(labelled: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Train the model by counting `notices` per `fold`, `feature` and segment."""
    features = array_prepend(_extract_features(), _EVERY_NOTICE)
    return (
        labelled.filter(col(LABEL).isin(*segments))
        .select("fold", LABEL, explode(features).alias("feature"))
        .groupBy("fold", "feature", LABEL)
        .agg(F.count("*").alias("notices"))
    )


def build_out_of_fold_models(model: DataFrame, folds: int) -> DataFrame:
    """Build a model for each fold from the counts of all other folds."""
    other_folds = array_remove(lit(list(range(folds))), col("fold"))
    return model.withColumn("fold", explode(other_folds))


def predict(notices: DataFrame, model: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Replace `fold` and the text with `predicted_label` and its probability, `confidence`.

    The other columns must uniquely identify each row. An empty model predicts the fallback segment.

    To avoid skew, no join key has a row per notice: the prior is added after aggregating the words,
    and common words use a broadcast join, so only rare words are matched in a shuffle join.
    """
    priors = materialize(_compute_priors(model, segments))
    weights = materialize(_compute_feature_weights(model, priors, segments))
    # At most n features can each account for 1/n of all occurrences, which bounds the broadcast.
    total_occurrences = weights.agg(total("seen")).first()[0]
    is_common = col("seen") >= total_occurrences * len(segments) / MAX_BROADCAST_WEIGHTS
    common = weights.filter(is_common).select(
        "fold", "feature", col("weights").alias("common")
    )
    rare = weights.filter(~is_common).select(
        "fold", col("feature").alias("lookup"), "weights"
    )

    key_columns = [name for name in notices.columns if name not in ("fold", TEXT)]
    # Words matched by the broadcast get a salted negative key, which never matches and avoids skew.
    salted_key = -1 - pmod(F.hash(*key_columns), lit(FEATURES))
    decay = 1 / (1 + col("place") * POSITION_DECAY)
    word_weights = coalesce("common", "weights")
    evidence = array(
        *(total(get(word_weights, i) * decay) for i in range(len(segments)))
    )
    max_score = col("best")
    best_label = get(
        lit(list(segments)), array_position("scores", max_score).cast("int") - 1
    )
    probability = 1 / array_sum(
        transform("scores", lambda score: exp(score - max_score))
    )
    return (
        notices.select(
            *key_columns,
            "fold",
            posexplode_outer(_extract_features()).alias("place", "feature"),
        )
        .join(broadcast(common), ["fold", "feature"], "left")
        .withColumn(
            "lookup", coalesce(when(isnull("common"), col("feature")), salted_key)
        )
        .join(rare, ["fold", "lookup"], "left")
        .groupBy(*key_columns, "fold")
        .agg(evidence.alias("evidence"))
        .join(broadcast(priors), "fold", "left")
        .withColumn(
            "scores", zip_with("prior", "evidence", lambda p, weight: log(p) + weight)
        )
        .withColumn("best", array_max("scores"))
        .select(
            *key_columns,
            coalesce(best_label, lit(FALLBACK_SEGMENT)).alias("predicted_label"),
            coalesce(probability, lit(0.0)).alias("confidence"),
        )
    )


def _count_per_segment(segments: Sequence[str]) -> Column:
    return array(
        *(total(when(col(LABEL) == name, col("notices"))) for name in segments)
    )


def _compute_priors(model: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Return one row per fold with each segment's share of the training notices."""
    return (
        model.filter(col("feature") == _EVERY_NOTICE)
        .groupBy("fold")
        .agg(
            transform(_count_per_segment(segments), lambda size: size + 0.5).alias(
                "sizes"
            )
        )
        .select(
            "fold",
            transform("sizes", lambda size: size / array_sum("sizes")).alias("prior"),
        )
    )


def _compute_feature_weights(
    model: DataFrame, priors: DataFrame, segments: Sequence[str]
) -> DataFrame:
    """Compute each feature's contribution to the log-probability of each segment, per fold."""

    def compute_weight(count: Column, prior: Column) -> Column:
        return log((count + SMOOTHING * prior) / (col("seen") + SMOOTHING) / prior)

    return (
        model.filter(col("feature") != _EVERY_NOTICE)
        .groupBy("fold", "feature")
        .agg(
            _count_per_segment(segments).alias("counts"), F.sum("notices").alias("seen")
        )
        .join(broadcast(priors), "fold")
        .select(
            "fold",
            "feature",
            "seen",
            zip_with("counts", "prior", compute_weight).alias("weights"),
        )
    )
