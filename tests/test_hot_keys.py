"""Tests that compare the skew-handling operators with plain Python reference implementations."""

import statistics
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tenderlake.operators.components import connected_components
from tenderlake.operators.joins import (
    broadcast_if_small,
    join_on_range,
    with_group_aggregates,
)
from tenderlake.operators.medians import exact_medians
from tenderlake.operators.slices import SlicedOrdering, with_rank
from tenderlake.plans.families import find_families
from tenderlake.queries import setup
from tenderlake.queries.market import PROCESS_FAMILIES_SQL
from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_sql


def table(spark, column_names, rows):
    return spark.createDataFrame(pa.table(dict(zip(column_names.split(), zip(*rows)))))


@pytest.fixture(scope="module")
def events():
    rng = Random(0)
    keys = ["hot"] * 1200 + ["warm"] * 400 + [f"k{i % 700}" for i in range(2000)]
    timestamps = rng.sample(range(10**6), len(keys))
    return [
        (key, ts, rng.choice(["a", "b", None])) for key, ts in zip(keys, timestamps)
    ]


def test_lag_lead_and_row_number_are_correct_across_slices(spark, events):
    df = table(spark, "key at value", events)
    annotated_df = SlicedOrdering(df, ["at"], "key").annotate(df, ["value"])

    events_by_key, expected = defaultdict(list), []
    for event in sorted(events, key=lambda event: event[1]):
        events_by_key[event[0]].append(event)
    for group in events_by_key.values():
        padded = [None, *(event[1:3] for event in group), None]
        for position, event in enumerate(group, 1):
            expected.append(
                (
                    event[1],
                    position,
                    len(group),
                    padded[position - 1],
                    padded[position + 1],
                )
            )
    actual = collect_sorted_rows(
        annotated_df, "at", "position", "total", "previous", "following"
    )
    assert actual == sorted(expected)


def test_only_hot_keys_are_split_and_slices_are_small(spark, events):
    df = table(spark, "key at value", events)
    boundaries = SlicedOrdering(df, ["at"], "key").cuts
    assert {point.key for point in boundaries.points} == {"hot", "warm"}
    slice_sizes_df = df.groupBy("key", boundaries.slice_of("key", "at")).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < len(events) / 10


def test_ranks_are_consecutive_with_nulls_first_and_code_point_order(spark):
    rng = Random(1)
    values = [None, "", "a", "Z", "é", "Ａ", "😀", 'q"\\']
    pairs = [(rng.choice(values), rng.choice(values)) for _ in range(900)]
    ranked_df = with_rank(table(spark, "a b", pairs), ["a", "b"], "rank")
    sorted_pairs = sorted(
        pairs, key=lambda pair: [(value is not None, value) for value in pair]
    )
    assert collect_sorted_rows(ranked_df, "rank", "a", "b") == [
        (n, *pair) for n, pair in enumerate(sorted_pairs, 1)
    ]


def test_medians_are_exact(spark):
    rng = Random(2)
    groups = {
        None: [1.0, 2.0, 1e9],
        "even": [rng.lognormvariate(0, 3) for _ in range(2000)],
        "far apart": [1e-9, 1e9],
        "flat": [1.0] * 999,
        "odd": [float(rng.randint(1, 9)) for _ in range(301)],
        "single": [5.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_medians(
        table(spark, "name value", rows), ["name"], "value", "median"
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        name: statistics.median(groups[name]) for name in groups
    }


def test_range_join_returns_all_matching_pairs(spark):
    rng = Random(3)
    points = [(rng.randint(-5, 105),) for _ in range(200)]
    ranges = [(rng.randint(0, 100), rng.randint(0, 100)) for _ in range(80)]
    points_df = table(spark, "x", [*points, (None,)])
    ranges_df = table(spark, "low high", ranges)
    assert collect_sorted_rows(
        join_on_range(points_df, "x", ranges_df, "low", "high")
    ) == sorted(
        (x, low, high) for (x,) in points for low, high in ranges if low <= x <= high
    )
    assert join_on_range(points_df, "x", ranges_df, "low").count() == sum(
        low <= x for (x,) in points for low, _ in ranges
    )


def test_group_aggregates_are_joined_to_each_row_once(spark, events):
    rows = [(key, ts) for key, ts, *_ in events] + [(None, -1), (None, -2)]
    group_sizes = Counter(key for key, _ in rows if key)
    result_df = with_group_aggregates(
        table(spark, "key at", rows), "key", "at", size=count("*")
    )
    assert collect_sorted_rows(result_df, "at", "size") == sorted(
        (ts, group_sizes.get(key)) for key, ts in rows
    )


@pytest.mark.parametrize("max_rows, hinted", [(10, True), (9, False)])
def test_broadcast_hint_depends_on_row_count(spark, capsys, max_rows, hinted):
    broadcast_if_small(spark.range(10), max_rows).explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted


def test_connected_components_handles_long_chains(spark):
    rng = Random(4)
    chain = rng.sample(range(40), 40)
    edges = list(zip(chain, chain[1:]))
    edges += [(199, leaf) for leaf in range(100, 199)]
    edges += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    for low in range(1000, 1018, 2):
        edges += [(low, low + 1), (low + 1, low)]

    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members)) for node, members in components.items() if len(members) > 1
    )
    result_df = connected_components(table(spark, "node other", edges))
    assert collect_sorted_rows(result_df, "node", "component") == expected


def test_families_are_linked_transitively_by_shared_values(spark, sample_tables):
    families_df = find_families(setup.stored(spark, sample_tables))
    assert_matches_sql(families_df, PROCESS_FAMILIES_SQL, sample_tables)
