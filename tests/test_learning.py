"""Test the trained models by their accuracy on held-out rows."""

import math
import statistics
from collections import Counter
from datetime import date

import pytest

from tenderlake.functions.segments import SEGMENTS
from tenderlake.learning.awards import forecast_awards
from tenderlake.learning.classifier import (
    cross_validate,
    train_and_label,
    route_by_confidence,
)
from tenderlake.learning.terms import find_segment_topics
from tenderlake.queries import learning, setup
from tenderlake.sources.versions import VersionedFolder
from tests.building import BUILDING, FOOD, HEALTH, notice, collect_sorted_rows, stored

CUTOFF = date(2026, 3, 15)
EARLY = {"data_publicacao": "2026-01-01"}


def agreement(label_pairs):
    return statistics.mean(
        actual == predicted for actual, predicted in label_pairs if actual and predicted
    )


@pytest.mark.parametrize("scale, at_least", [("sf0.01", 0.80), ("sf0.1", 0.85)])
def test_classifier_meets_holdout_accuracy_threshold(spark, data_dir, scale, at_least):
    rows = learning.segment_classifier(spark, f"{data_dir}/{scale}").collect()
    assert (
        agreement((row.stored_label, row.predicted_label) for row in rows) >= at_least
    )
    assert all(
        row.predicted_label in SEGMENTS and 0 <= row.confidence <= 1 for row in rows
    )


def test_predictions_depend_only_on_text(spark, output):
    training_notices = [notice(f"F{n}", "pão e leite", FOOD, **EARLY) for n in range(9)]
    training_notices += [
        notice(f"H{n}", "luvas e seringas", HEALTH, **EARLY) for n in range(8)
    ]
    holdout_notices = [
        notice(None, "Seringas"),
        notice("A", "SERINGAS", BUILDING, data_publicacao="2026-03-15"),
        notice("B", "seringas", FOOD, data_publicacao="2026-02-30"),
        notice("C", "enchimento " * 5000 + "luvas", **EARLY),
        notice("D", "😀 ?"),
        notice("E", None),
    ]
    predictions = train_and_label(
        stored(spark, *training_notices, *holdout_notices), CUTOFF, output
    )
    rows = collect_sorted_rows(
        predictions.rows, "numero_controle", "predicted_label", "confidence"
    )
    assert [row[1] for row in rows] == [HEALTH, HEALTH, HEALTH, HEALTH, FOOD]
    assert rows[0][2] == rows[1][2] == rows[2][2] > rows[4][2]
    assert collect_sorted_rows(VersionedFolder(spark, output, "agreement").read()) == [
        (2, 0.0)
    ]


def test_predicts_fallback_label_without_training_data(spark, output):
    predictions = train_and_label(stored(spark, notice("A", "pão")), CUTOFF, output)
    assert collect_sorted_rows(predictions.rows, "predicted_label", "confidence") == [
        ("Outros", 0.0)
    ]


def test_routes_lowest_confidence_notices_to_hosted_model(spark, sample_tables, output):
    predictions = train_and_label(setup.stored(spark, sample_tables), CUTOFF, output)
    rows = route_by_confidence(predictions, output).collect()
    hosted, local = (
        [row for row in rows if row.route == route] for route in ("hosted", "local")
    )
    assert len(hosted) == 3 * len(rows) // 10 == len(rows) - len(local)
    assert max(row.confidence for row in hosted) <= min(row.confidence for row in local)
    assert not any(row.local_label for row in hosted)
    assert agreement((row.stored_label, row.local_label) for row in local) >= 0.87
    work_list_df = VersionedFolder(spark, output, "work_list").read()
    assert work_list_df.count() == sum(row.stored_label is None for row in hosted)


def test_cross_validation_counts_every_labelled_notice_once(spark, sample_tables):
    labelled_df = setup.stored(spark, sample_tables).dropna(
        subset=["objeto_compra", "segmento_mei"]
    )
    expected_counts = dict(
        collect_sorted_rows(labelled_df.groupBy("segmento_mei").count())
    )
    actual_counts, correct_count = Counter(), 0
    for row in learning.segment_classifier_evaluation(spark, sample_tables).collect():
        assert row.label_total == expected_counts[row.stored_label]
        actual_counts[row.stored_label] += row.notices
        correct_count += row.notices * (row.stored_label == row.predicted_label)
    assert actual_counts == expected_counts
    assert correct_count / actual_counts.total() >= 0.80


def test_cross_validation_does_not_leak_duplicate_text_across_folds(spark, output):
    duplicate_notices = [
        notice(f"H{n}", "seringas" if n % 2 else "SERINGAS", HEALTH) for n in range(30)
    ]
    distinct_notices = [notice(f"F{n}", f"leite lote {n}", FOOD) for n in range(30)]
    evaluation = cross_validate(
        stored(spark, *duplicate_notices, *distinct_notices), output
    )
    assert collect_sorted_rows(
        evaluation.per_segment, "segmento_mei", "precision", "recall"
    ) == [
        (FOOD, 0.5, 1.0),
        (HEALTH, None, 0.0),
    ]


def test_topics_group_by_subject_and_ignore_boilerplate(spark):
    subject_counts = {
        ("urnas funerárias", "Outros"): 12,
        ("ração animal", "Outros"): 8,
        ("leite", "Outros"): 2,
        ("leite", FOOD): 200,
    }
    templates = ["Aquisição de {} para escolas", "Registro de preços: {}"]
    notices = [
        notice(f"{subject}{label}{n}", templates[n % 2].format(subject), label)
        for (subject, label), count in subject_counts.items()
        for n in range(count)
    ]
    assert collect_sorted_rows(
        find_segment_topics(stored(spark, *notices)), "top_terms", "notices"
    ) == [
        (None, 2),
        ("animal, racao", 8),
        ("funerarias, urnas", 12),
    ]


def test_each_segment_notice_is_assigned_to_one_topic(spark, sample_tables):
    other_segment_df = setup.stored(spark, sample_tables).filter(
        "segmento_mei = 'Outros'"
    )
    topics = learning.other_segment_topics(spark, sample_tables).collect()
    assert len(topics) > 3
    assert (
        sum(topic.notices for topic in topics)
        == other_segment_df.dropna(subset="objeto_compra").count()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_award_predictions_halve_baseline_error(spark, data_dir, scale):
    rows = learning.award_value_model(spark, f"{data_dir}/{scale}").collect()
    assert all(0 < row.predicted_award < math.inf for row in rows)
    awarded_rows = [row for row in rows if (row.valor_total_homologado or 0) > 0]

    def median_error(column):
        return statistics.median(
            abs(math.log(row[column] / row.valor_total_homologado))
            for row in awarded_rows
        )

    assert median_error("predicted_award") <= 0.5 * median_error("valor_total_estimado")


def test_forecast_falls_back_to_estimate_without_award_history(spark, output):
    notices_df = stored(
        spark,
        notice("A", valor_total_estimado=0.1, valor_total_homologado=0.05),
        notice("B", valor_total_estimado=7.3, **EARLY),
        notice("C", valor_total_estimado=-1.0, valor_total_homologado=5.0, **EARLY),
    )
    forecast = forecast_awards(notices_df, CUTOFF, output)
    assert collect_sorted_rows(forecast.rows, "numero_controle", "predicted_award") == [
        ("A", 0.1),
        ("B", 7.3),
    ]
    assert collect_sorted_rows(forecast.errors) == [
        pytest.approx((1, math.log(2), math.log(2)))
    ]
