"""Validate each named query against its reference SQL, defined in the same module."""

import inspect

import pytest

from tenderlake.cli import get_named_queries
from tests.comparing import assert_matches_sql
from tests.parallel import start_selected_cases

QUERIES = get_named_queries()
STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def comparisons(spark, request, sample_tables, messy):
    table_dirs = {"sample": sample_tables, "messy": messy}

    def compare(name, tables):
        table_dir = table_dirs[tables]
        assert_matches_sql(QUERIES[name](spark, table_dir), STATEMENTS[name], table_dir)

    yield from start_selected_cases(request, test_query_matches_its_sql, compare)


@pytest.mark.parametrize("tables", ["sample", "messy"])
@pytest.mark.parametrize("name", [name for name in QUERIES if STATEMENTS[name]])
def test_query_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_only_approximate_and_ml_queries_lack_reference_sql():
    assert {name for name in QUERIES if not STATEMENTS[name]} == {
        "approx_amount_quantiles",
        "approx_distinct_notices",
        "approx_heavy_agencies",
        "award_value_model",
        "classifier_routing",
        "label_review_sample",
        "other_segment_topics",
        "segment_classifier",
        "segment_classifier_evaluation",
    }
