import heapq
import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from tenderlake.llm import mixing
from tenderlake.llm.mixing import Mixture, Pool, interleave, mix, build_mixture_schedule
from tenderlake.sources.workspace import session_defaults
from tests.llm.documents import documents, edge_case_rows


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(doc_id, "text") for doc_id in range(len(sources))], sources
    )


def earliest_deadline_first(weights, slots):
    scheduled = dict.fromkeys(sorted(weights), 0)
    for slot in range(slots):
        released = [
            name
            for name in scheduled
            if math.floor(scheduled[name] / weights[name]) <= slot
        ]
        next_source = min(
            released, key=lambda name: math.ceil((scheduled[name] + 1) / weights[name])
        )
        scheduled[next_source] += 1
        yield next_source


@pytest.mark.parametrize(
    "weights, block_docs",
    [
        ({"a": 0.5, "b": 0.3, "c": 0.2}, 1),
        ({"a": 50, **dict.fromkeys("bcdefg", 3), "h": 1}, 1),
        ({"a": 7, "b": 11, "c": 13}, 3),
        ({"a": 0.61803, "b": 0.38197}, 1),
        ({"a": math.pi, "b": 1 / 3, "c": 1e-30}, 1),
    ],
)
def test_order_matches_edf_scheduler_with_deviation_below_one_block(
    spark, weights, block_docs
):
    total = sum(Fraction(str(weight)) for weight in weights.values())
    targets = {name: Fraction(str(weight)) / total for name, weight in weights.items()}
    schedule = build_mixture_schedule(
        make_corpus(spark, dict.fromkeys(weights, 200)),
        Mixture(weights, 150, block_docs),
    )
    rows = schedule.where("selected").orderBy("position").collect()
    assert [row.position for row in rows] == list(range(150 * block_docs))
    assert all(row.release <= row.slot < row.deadline for row in rows)
    order = [row.source for row in rows[::block_docs]]
    assert order == list(earliest_deadline_first(targets, 150))
    for slots in range(1, 151):
        assert all(
            abs(order[:slots].count(name) - targets[name] * slots) < 1
            for name in targets
        )


def test_positions_depend_on_seed_but_not_partition_count(spark, monkeypatch, capsys):
    docs = make_corpus(spark, {"hot": 900, "cold": 100})
    mixture = Mixture({"hot": 2, "cold": 1}, 300)

    def collect_positions(seed):
        return dict(
            build_mixture_schedule(docs, mixture, seed)
            .select("doc_id", "position")
            .collect()
        )

    baseline = collect_positions(0)
    monkeypatch.setattr(mixing, "shuffle_partitions", lambda spark: 300)
    assert baseline == collect_positions(0) != collect_positions(1)
    build_mixture_schedule(docs, mixture).explain()
    assert not re.search("Python|Pandas|Arrow|SinglePartition", capsys.readouterr().out)


def assert_deviation_below_one_block(order, targets):
    counts = Counter()
    for slots, source in enumerate(order, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - target * slots) < 1 for name, target in targets.items()
        )


def square_root_shares(sizes):
    total = sum(size**0.5 for size in sizes.values())
    return {name: size**0.5 / total for name, size in sizes.items()}


def test_temperature_sampling_meets_targets_by_downsampling_and_repeating_epochs(spark):
    sizes = {"large": 9000, "small": 900, None: 100}
    docs = make_corpus(spark, sizes)
    targets = square_root_shares(sizes)
    mixture = Mixture.tempered(docs, exponent=0.5)
    rows = build_mixture_schedule(docs, mixture).drop("row").collect()
    selected = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in selected] == list(range(10_000))
    assert_deviation_below_one_block([row.source for row in selected], targets)
    assert sorted(row.doc_id for row in rows if row.epoch == 0) == list(range(10_000))
    smallest_source_rows = [row for row in selected if row.source is None]
    assert [row.epoch for row in smallest_source_rows] == [
        n // 100 for n in range(len(smallest_source_rows))
    ]
    assert len({(row.doc_id, row.epoch) for row in selected}) == 10_000

    mixed = mix(docs, mixture)
    interleaved = interleave(mixed).orderBy("position").collect()
    assert mixed.columns == docs.columns
    assert [row.position for row in interleaved] == list(range(10_000))
    assert Counter(row.doc_id for row in interleaved) == Counter(
        row.doc_id for row in selected
    )
    source_by_id = {row.doc_id: row.source for row in selected}
    achieved = {row.source: row.achieved for row in selected}
    assert_deviation_below_one_block(
        [source_by_id[row.doc_id] for row in interleaved], achieved
    )
    assert (
        len(
            {
                row.doc_id
                for row in interleaved[:500]
                if source_by_id[row.doc_id] is None
            }
        )
        > 25
    )


def test_interleave_shuffles_texts_once(spark):
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        interleaved = interleave(make_corpus(spark, {"a": 3, "b": 2}))
        plan = interleaved._jdf.queryExecution().executedPlan().toString()
    # One exchange is for the texts, and one for their positions.
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("repeat", [False, True])
def test_bucketed_mix_selects_same_rows_as_schedule(spark, repeat):
    rows = [
        *((doc_id, "text") for doc_id in range(600)),
        *[(600, "again")] * 40,
        *edge_case_rows(),
    ]
    sources = ["hot"] * 600 + ["copies"] * 40 + [None] * len(edge_case_rows())
    docs = documents(spark, [*rows, (601, "text")], [*sources, "unweighted"])
    mixture = Mixture({"hot": 4, "copies": 1, None: 1}, slots=333, repeat=repeat)
    row_counts = Counter(mix(docs, mixture).collect())
    assert row_counts == Counter(
        build_mixture_schedule(docs, mixture)
        .where("selected")
        .select("row.*")
        .collect()
    )
    assert (row_counts.total() == 333) == repeat


def test_small_temperature_sampled_mix_has_no_duplicates(spark):
    docs = make_corpus(spark, {"large": 900, "small": 100})
    mixed = mix(docs, Mixture.tempered(docs, exponent=0.5, slots=400)).distinct()
    assert Counter(row.source for row in mixed.collect()) == {
        "large": 300,
        "small": 100,
    }


def test_release_times_and_deadlines_are_exact_when_products_exceed_64_bits(spark):
    block = 29_999_999_998
    share = 30_000_000_001
    period = 4 * 10**10
    bounds = (
        f(lit(block), lit(share), period)
        for f in (mixing._release_time, mixing._deadline)
    )
    assert spark.range(1).select(*bounds).first() == (
        block * period // share,
        -(-(block + 1) * period // share),
    )


def test_schedule_handles_edge_case_rows_and_unweighted_or_exhausted_sources(spark):
    rows = edge_case_rows()
    docs = documents(
        spark, [*rows, (1, "a"), (2, "b")], [None] * len(rows) + ["short", "unknown"]
    )
    schedule = build_mixture_schedule(
        docs, Mixture({None: 1, "short": 1, "unwanted": 0}, slots=6)
    ).collect()
    null_source_slots = sorted(row.slot for row in schedule if row.source is None)
    assert null_source_slots == list(range(0, 2 * len(rows), 2))
    assert sorted(row.slot for row in schedule if row.selected) == [0, 1, 2, 4]
    assert [
        (row.slot, row.selected) for row in schedule if row.source == "unknown"
    ] == [(None, False)]


def test_unlisted_sources_share_pool_weight(spark):
    docs = make_corpus(spark, {"web": 60, "spam": 20, None: 10, "~": 10, "": 10})
    schedule = build_mixture_schedule(
        docs, Mixture({"web": 2, "spam": 0, Pool.OTHERS: 1}, slots=90)
    )
    order = [
        row.source for row in schedule.where("selected").orderBy("position").collect()
    ]
    assert order[0::3] == order[1::3] == ["web"] * 30
    assert Counter(order[2::3]) == {None: 10, "~": 10, "": 10}


def sequential_schedule(shares, slots):
    period, ready_queue = sum(shares.values()), []
    released = [[] for _ in range(slots)]
    for name, share in shares.items():
        for block in range(-(-slots * share // period)):
            release = block * period // share
            deadline = -(-(block + 1) * period // share)
            released[release].append((deadline, name, block, release))
    for slot, blocks in enumerate(released):
        for block in blocks:
            heapq.heappush(ready_queue, block)
        yield slot, *heapq.heappop(ready_queue)


def assert_exact_mix(spark, sizes):
    docs = make_corpus(spark, sizes)
    targets = square_root_shares(sizes)
    total = sum(sizes.values())
    mixture = Mixture.tempered(docs, exponent=0.5)
    source_counts = Counter(
        dict(mix(docs, mixture).groupBy("source").count().collect())
    )
    assert all(
        abs(source_counts[name] - target * total) < 1
        for name, target in targets.items()
    )
    rows = build_mixture_schedule(docs, mixture).where("selected").drop("row").collect()
    assignments = sorted(
        (row.slot, row.deadline, row.source, row.block, row.release) for row in rows
    )
    assert assignments == list(
        sequential_schedule(dict(mixture.weights.collect()), total)
    )
    assert Counter(row.source for row in rows) == source_counts
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert all(math.isclose(row.weight, targets[row.source]) for row in rows)
    assert all(row.achieved == source_counts[row.source] / total for row in rows)


def test_large_mix_meets_exact_quotas_for_hundreds_of_skewed_sources(
    spark, monkeypatch
):
    # Use several windows per period to also test scheduling across window boundaries.
    monkeypatch.setattr(mixing, "_WINDOW_SLOTS", 4096)
    sites = {f"site{i}": 3000 // i for i in range(1, 901)}
    assert_exact_mix(spark, {"hot": 11_000, **sites})


def test_sixty_window_mix_is_exact_after_two_split_passes(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_WINDOW_SLOTS", 16)
    assert [
        (split.width, split.ways) for split in mixing._plan_split_passes(10, 4)
    ] == [(128, 8), (16, 8)]
    sites = {f"site{i}": 150 // i for i in range(1, 31)}
    assert_exact_mix(spark, {"hot": 370, **sites})


def test_mix_meets_quotas_and_deadlines_for_thousands_of_sources(spark):
    sites = {f"site{i}": 1 + i % 5 for i in range(3000)}
    assert_exact_mix(spark, {"hot": 500, **sites})


def test_empty_corpus_returns_empty_mix(spark):
    docs = make_corpus(spark, {"a": 1}).limit(0)
    mixture = Mixture.tempered(docs, exponent=0.5)
    assert (
        build_mixture_schedule(docs, mixture).collect()
        == mix(docs, mixture).collect()
        == []
    )


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": math.nan}, {"a": math.inf}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights, 10).shares()
