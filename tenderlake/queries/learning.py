"""Machine learning and text mining queries over the stored notices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlake.learning.awards import forecast_awards
from tenderlake.learning.classifier import (
    Predictions,
    cross_validate,
    train_and_label,
    route_by_confidence,
)
from tenderlake.learning.terms import find_key_terms, find_segment_topics
from tenderlake.queries import setup
from tenderlake.queries import sql_parts as sql
from tenderlake.sources.workspace import make_temp_path

LABELS_BEFORE = date(2026, 3, 15)
AWARDS_BEFORE = date(2026, 2, 1)


def _train_and_predict(spark: SparkSession, data_dir: str, output: str) -> Predictions:
    segments = setup.segments(spark, data_dir)
    return train_and_label(
        setup.stored(spark, data_dir), LABELS_BEFORE, output, segments
    )


def segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label for each notice that has text and is not in the training set."""
    return _train_and_predict(
        spark, data_dir, make_temp_path(spark, "classifier")
    ).rows.drop("store_id")


def classifier_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict as in `segment_classifier`, routing the least confident 30% to the hosted model."""
    output = make_temp_path(spark, "routing")
    return route_by_confidence(
        _train_and_predict(spark, data_dir, output), output, hosted_percent=30
    )


def segment_classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's confusion matrix from five-fold cross-validation."""
    output = make_temp_path(spark, "evaluation")
    return cross_validate(
        setup.stored(spark, data_dir), output, setup.segments(spark, data_dir)
    ).confusion


def segment_key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most discriminative terms for each segment."""
    return find_key_terms(setup.stored(spark, data_dir))


SEGMENT_KEY_TERMS_SQL = sql.build_query(
    f"""
mentions AS (
    SELECT DISTINCT store_id, segmento_mei, unnest({sql.words("objeto_compra", "[a-z]+")}) AS term
    FROM stored_notices WHERE segmento_mei IS NOT NULL),
scored AS (
    SELECT segmento_mei, term, in_segment, everywhere - in_segment AS elsewhere,
        (in_segment + 1) / (elsewhere + 1) AS score
    FROM (SELECT segmento_mei, term, count(*) AS in_segment FROM mentions GROUP BY ALL)
    JOIN (SELECT term, count(*) AS everywhere FROM mentions GROUP BY ALL) USING (term)
    WHERE length(term) >= 4 AND in_segment >= 2)""",
    """
SELECT segmento_mei,
    (row_number() OVER (PARTITION BY segmento_mei ORDER BY score DESC, term))::INTEGER AS term_rank,
    term, in_segment, elsewhere, score
FROM scored QUALIFY term_rank <= 20""",
)


def other_segment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from notices labelled Outros as candidates for new segments."""
    return find_segment_topics(setup.stored(spark, data_dir))


def award_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the award value for each priced notice that is not in the training set."""
    output = make_temp_path(spark, "awards")
    return forecast_awards(setup.stored(spark, data_dir), AWARDS_BEFORE, output).rows
