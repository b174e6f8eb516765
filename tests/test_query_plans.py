"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tenderlake.cli import get_named_queries
from tenderlake.learning import bayes
from tenderlake.plans.alerts import find_alerts
from tenderlake.plans.ingest import decoded_batch, merge_records
from tenderlake.queries import setup
from tenderlake.sources import workspace
from tenderlake.sources.tables import NoticeTable
from tests.building import NOW, notice, make_raw_df, make_record, stored

QUERIES = get_named_queries()


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan_of(spark, sample_tables, explained):
    return lambda name: explained(QUERIES[name](spark, sample_tables))


def extract_read_schemas(plan):
    return set(re.findall(r"ReadSchema: struct<(.*)>", plan))


def test_deadline_filter_is_pushed_down_and_nested_fields_are_pruned(plan_of):
    plan = plan_of("alert_report_lines")
    assert "GreaterThanOrEqual(data_encerramento_proposta,2026-04-06T12:00:00)" in plan
    assert "unidade_orgao:struct<uf_sigla:string>" in plan
    assert "Exchange" not in plan


def test_publication_date_filter_is_pushed_down(plan_of):
    plan = plan_of("day_comparison")
    assert "StringStartsWith(data_publicacao,2026-04-05)" in plan
    assert extract_read_schemas(plan) == {
        "numero_controle:string,data_publicacao:string"
    }


def test_unused_columns_are_pruned_before_normalization(plan_of):
    assert extract_read_schemas(plan_of("approx_heavy_agencies")) == {
        "orgaoentidade:struct<cnpj:string>"
    }


@pytest.mark.parametrize(
    "name", ["last_write_wins", "top_opportunities", "label_review_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["alerts_per_run", "missed_alerts", "api_window_scan"])
def test_range_joins_avoid_cartesian_and_nested_loop_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["normalize_notices", "envelope_explode", "resolve_label", "segment_key_terms"],
)
def test_row_transformations_use_no_python_udfs(plan_of, name):
    assert not re.search("Python|Pandas|Arrow", plan_of(name))


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def extract_shuffled_columns(plan):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_table_read_uses_single_scan_after_multiple_commits(
    spark, output, explained, without_broadcasts
):
    table = NoticeTable(spark, output)
    for key, month in [("A", "02"), ("B", "03"), ("A", "04")]:
        table.upsert(stored(spark, notice(key, data_publicacao=f"2026-{month}-06")))
    plan = explained(find_alerts(table.read(), NOW).closing)
    assert not re.search("Exchange|Join", plan)
    assert plan.count("GreaterThanOrEqual(data_encerramento_proposta") == 1


def test_committed_table_scan_pushes_down_date_filter_and_prunes_nested_fields(
    spark, sample_tables, explained
):
    scan_df = QUERIES["store_scan"](spark, sample_tables)
    plan = explained(scan_df)
    assert set(re.findall("month=(.*?)/", str(scan_df.inputFiles()))) == {
        "2026-03",
        "2026-04",
    }
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(data_publicacao,2026-04-06\)", plan
    )
    (read_schema,) = extract_read_schemas(plan)
    assert (
        "unidade_orgao:struct<uf_sigla:string>" in read_schema
        and "orgao_entidade" not in read_schema
    )


def test_ingest_shuffles_records_once_and_never_response_bodies(
    spark, sample_tables, explained, without_broadcasts
):
    with decoded_batch(setup.pages(spark, sample_tables)) as batch:
        plan = explained(
            batch.new_rows(setup.stored(spark, sample_tables))
        ) + explained(batch.scans)
    assert "numero_controle:string,segmento_mei:string" in extract_read_schemas(plan)
    payload_columns = [
        columns & {"body", "element", "elements", "col"}
        for columns in extract_shuffled_columns(plan)
    ]
    assert list(filter(None, payload_columns)) == [{"element"}]


def test_bulk_merge_avoids_shuffling_raw_records_and_sizes_join_partitions(
    spark, output, explained, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(workspace, "ROWS_PER_PIECE", 2, raising=False)
    table = NoticeTable(
        spark, output, stored(spark, *(notice(str(n)) for n in range(20)))
    )
    monkeypatch.setattr(
        table,
        "rewrite",
        lambda _, merge, *args, **kwargs: explained(merge(table.read())),
    )
    plan = merge_records(
        make_raw_df(spark, *(make_record(str(n % 30)) for n in range(60))), table
    )
    assert not any(
        "objetocompra" in columns for columns in extract_shuffled_columns(plan)
    )
    assert re.findall(r"hashpartitioning\(_slot#\d+, (\d+)\)", plan) == ["21", "21"]


def test_alert_ranking_does_not_rescan_table(plan_of):
    assert "stored_notices" not in plan_of("deadline_alerts")


def test_predictions_are_unchanged_with_lower_broadcast_limit(
    spark, sample_tables, monkeypatch
):
    segments = (*setup.segments(spark, sample_tables), "a thirteenth")
    notices = setup.stored(spark, sample_tables).dropna(subset="objeto_compra")
    notices = notices.select(
        "store_id", "objeto_compra", "segmento_mei", lit(0).alias("fold")
    )

    def collect_predictions():
        predictions_df = bayes.predict(
            notices, bayes.train(notices, segments), segments
        )
        return sorted(
            predictions_df.select(
                "store_id", "predicted_label", F.round("confidence", 6)
            ).collect()
        )

    expected = collect_predictions()
    monkeypatch.setattr(bayes, "MAX_BROADCAST_WEIGHTS", 2000)
    assert collect_predictions() == expected
