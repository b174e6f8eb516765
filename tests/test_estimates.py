"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tenderlake.plans.estimates import heavy_hitter_agencies
from tenderlake.plans.labels import sample_per_segment
from tenderlake.queries import label_reports, market, setup
from tenderlake.queries import sql_parts as sql
from tests.building import collect_sorted_rows
from tests.comparing import connect


@pytest.fixture(params=["large", "messy"])
def folder(request, data_dir, messy):
    return messy if request.param == "messy" else f"{data_dir}/sf0.1"


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    query = sql.build_query(
        sql.NORMALIZED,
        f"""
        SELECT unnest(['day', 'month', 'all']) AS grain,
            unnest([left(data_publicacao, 10), left(data_publicacao, 7), 'all']) AS period_name,
            numero_controle, orgao_entidade_cnpj
        FROM normalized WHERE {sql.day("data_publicacao")} IS NOT NULL""",
    )
    exact_counts = connect(folder).sql(
        f"""SELECT grain, period_name, count(DISTINCT numero_controle),
            count(DISTINCT orgao_entidade_cnpj) FROM ({query}) GROUP BY ALL ORDER BY ALL"""
    )
    estimates = collect_sorted_rows(market.approx_distinct_notices(spark, folder))
    for estimate, expected in zip(estimates, exact_counts.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    groups = connect(folder).sql(
        """SELECT segmento_mei, unidade_orgao.uf_sigla, list_sort(list(valor_total_estimado))
        FROM stored_notices WHERE valor_total_estimado > 0 GROUP BY ALL"""
    )
    amounts = {(segment, state): values for segment, state, values in groups.fetchall()}
    estimates = collect_sorted_rows(market.approx_amount_quantiles(spark, folder))
    assert len(estimates) == len(amounts)
    for segment, state, size, *quantiles in estimates:
        values, tolerance = amounts[segment, state], 0.01 * size + 1
        assert size == len(values) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            min_rank = bisect_left(values, amount) + 1
            max_rank = bisect_right(values, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_agencies_and_exclude_rare_ones(
    spark, folder
):
    query = sql.build_query(
        sql.NORMALIZED,
        "SELECT orgao_entidade_cnpj AS cnpj, count(*) FROM normalized WHERE cnpj <> '' GROUP BY 1",
    )
    exact_counts = dict(connect(folder).sql(query).fetchall())
    num_rows = sum(exact_counts.values())
    heavy_hitters = collect_sorted_rows(market.approx_heavy_agencies(spark, folder))
    assert {
        cnpj for cnpj in exact_counts if exact_counts[cnpj] >= 0.005 * num_rows
    } <= {row[0] for row in heavy_hitters}
    for cnpj, estimate, total_rows in heavy_hitters:
        assert total_rows == num_rows and exact_counts[cnpj] >= 0.004 * num_rows
        assert abs(estimate - exact_counts[cnpj]) <= 0.001 * num_rows


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, bucket = 400_000, col("id") % 2000
    cnpj = when(bucket < 10, "heavy").when(bucket < 17, "light").otherwise(F.hex("id"))
    df = spark.range(num_rows).select(
        struct(cnpj.alias("cnpj")).alias("orgao_entidade")
    )
    assert collect_sorted_rows(heavy_hitter_agencies(df)) == [
        ("heavy", pytest.approx(2000, abs=400), num_rows)
    ]


def test_stratified_sample_is_balanced_unbiased_and_deterministic(spark, folder):
    notices_df = setup.stored(spark, folder)
    keys_by_segment = defaultdict(list)
    sample_weights = defaultdict(dict)
    labelled_df = notices_df.dropna(subset=["segmento_mei", "objeto_compra"])
    for _, key, segment in collect_sorted_rows(
        labelled_df, "store_id", "numero_controle", "segmento_mei"
    ):
        keys_by_segment[segment].append(key)
    sample = collect_sorted_rows(label_reports.label_review_sample(spark, folder))
    for key, segment, _, weight in sample:
        sample_weights[segment][key] = weight

    for segment, keys in keys_by_segment.items():
        sample_size = min(100, len(keys))
        assert (
            list(sample_weights[segment].values())
            == [len(keys) / sample_size] * sample_size
        )
        for ordered_keys in (keys, sorted(keys, key=str)) if len(keys) >= 200 else ():
            assert (
                30
                <= len(sample_weights[segment].keys() & ordered_keys[: len(keys) // 2])
                <= 70
            )
    assert collect_sorted_rows(sample_per_segment(notices_df.repartition(7))) == sample
    if len(sample) < labelled_df.count():
        assert collect_sorted_rows(sample_per_segment(notices_df, seed=2)) != sample
