"""Train a business segment classifier on stored labels to reduce calls to the hosted model."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    pmod,
    try_divide,
    when,
)

from tenderlake.arguments import validate_count
from tenderlake.functions.numbers import total
from tenderlake.functions.predicates import published_before
from tenderlake.functions.segments import SEGMENTS
from tenderlake.functions.text import text_digest
from tenderlake.learning import bayes
from tenderlake.operators.slices import with_rank
from tenderlake.schema import KEY, LABEL, TEXT
from tenderlake.sources.versions import VersionedFolder
from tenderlake.sources.workspace import materialize


@dataclass(frozen=True)
class Predictions:
    """One persisted row per notice with `stored_label`, `predicted_label` and `confidence`."""

    rows: DataFrame

    @property
    def agreement(self) -> DataFrame:
        """The number of held-out labelled notices and their label agreement rate, as one row."""
        labels_match = (col("stored_label") == col("predicted_label")).cast("double")
        return self.rows.agg(
            count("stored_label").alias("held_out"),
            avg(labels_match).alias("agreement"),
        )


@dataclass(frozen=True)
class Evaluation:
    """Cross-validation results. `confusion` counts `notices` per stored and predicted label."""

    confusion: DataFrame

    @property
    def per_segment(self) -> DataFrame:
        """Precision and recall of each segment; null where nothing was predicted or stored."""
        is_stored = col(LABEL) == col("stored_label")
        is_predicted = col(LABEL) == col("predicted_label")
        notice_count = col("notices")
        labels = array_distinct(array("stored_label", "predicted_label"))
        return (
            self.confusion.withColumn(LABEL, explode(labels))
            .groupBy(LABEL)
            .agg(
                total(when(is_stored, notice_count)).alias("stored"),
                total(when(is_predicted, notice_count)).alias("predicted"),
                total(when(is_stored & is_predicted, notice_count)).alias("agreeing"),
            )
            .withColumns(
                {
                    "precision": try_divide("agreeing", "predicted"),
                    "recall": try_divide("agreeing", "stored"),
                }
            )
        )


def train_and_save_model(
    labelled: DataFrame, output: str, segments: Sequence[str] = SEGMENTS
) -> None:
    """Train on the texts and labels of the given notices, and save the model under `output`."""
    model = bayes.train(labelled.withColumn("fold", lit(0)), segments)
    VersionedFolder(labelled.sparkSession, output, "model").save(model)


def label_with_saved_model(
    notices: DataFrame,
    output: str,
    segments: Sequence[str] = SEGMENTS,
    id_column: str = "store_id",
) -> Predictions:
    """Predict a segment for each notice with non-null text, using the latest model under `output`.

    The predictions and their agreement with any existing labels are saved alongside the model.
    For a `NoticeTable`, which has no surrogate id, pass its key as `id_column`.
    """

    def get_folder(name: str) -> VersionedFolder:
        return VersionedFolder(notices.sparkSession, output, name)

    texts = notices.filter(col(TEXT).isNotNull()).select(
        *dict.fromkeys([id_column, KEY]),
        col(LABEL).alias("stored_label"),
        lit(0).alias("fold"),
        TEXT,
    )
    predicted = bayes.predict(texts, get_folder("model").read(), segments)
    predictions = Predictions(get_folder("predictions").save(predicted))
    get_folder("agreement").save(predictions.agreement)
    return predictions


def train_and_label(
    notices: DataFrame,
    train_before: date,
    output: str,
    segments: Sequence[str] = SEGMENTS,
    id_column: str = "store_id",
) -> Predictions:
    """Train on the labelled notices published before `train_before` and label all the others."""
    is_training = col(LABEL).isNotNull() & published_before(train_before)
    train_and_save_model(notices.filter(is_training), output, segments)
    return label_with_saved_model(
        notices.filter(~is_training), output, segments, id_column
    )


def route_by_confidence(
    predictions: Predictions,
    output: str,
    hosted_percent: int = 30,
    id_column: str = "store_id",
) -> DataFrame:
    """Route the lowest-confidence notices to the hosted model; use the local label for the rest.

    Unlabelled notices routed to the hosted model are saved under `output` as its work list.
    """
    if hosted_percent not in range(101):
        raise ValueError("hosted_percent must be a whole number from 0 to 100")
    df = predictions.rows
    spark = predictions.rows.sparkSession
    ranked = with_rank(df, ["confidence", id_column], "place")
    is_hosted = col("place") <= hosted_percent * df.count() // 100
    routed = ranked.select(
        KEY,
        "stored_label",
        when(is_hosted, "hosted").otherwise("local").alias("route"),
        when(~is_hosted, col("predicted_label")).alias("local_label"),
        "confidence",
    )
    routes = VersionedFolder(spark, output, "routes").save(routed)
    work_list = routes.filter((col("route") == "hosted") & col("stored_label").isNull())
    VersionedFolder(spark, output, "work_list").save(
        work_list.select(KEY, "confidence")
    )
    return routes


def cross_validate(
    notices: DataFrame,
    output: str,
    segments: Sequence[str] = SEGMENTS,
    folds: int = 5,
    id_column: str = "store_id",
) -> Evaluation:
    """Predict each labelled notice with a model trained on the other folds.

    Folds are assigned by text hash, so duplicate texts cannot leak between training and test
    sets. The confusion matrix and per-segment metrics are saved under `output`.
    """
    validate_count("folds", folds, at_least=2)
    fold = pmod(F.hash(text_digest(col(TEXT))), lit(folds)).alias("fold")
    labelled = notices.dropna(subset=[TEXT, LABEL]).select(id_column, LABEL, TEXT, fold)
    models = bayes.build_out_of_fold_models(
        materialize(bayes.train(labelled, segments)), folds
    )
    confusion = (
        bayes.predict(labelled, models, segments)
        .groupBy(col(LABEL).alias("stored_label"), "predicted_label")
        .agg(count("*").alias("notices"))
        .withColumn(
            "label_total", F.sum("notices").over(Window.partitionBy("stored_label"))
        )
    )
    spark = notices.sparkSession
    evaluation = Evaluation(VersionedFolder(spark, output, "confusion").save(confusion))
    VersionedFolder(spark, output, "per_segment").save(evaluation.per_segment)
    return evaluation
