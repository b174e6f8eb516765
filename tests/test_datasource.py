"""Tests for the Spark data source, using a fake API in place of network calls."""

import json
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from tenderlake.arguments import Request
from tenderlake.operators.pages import validate_pages
from tenderlake.plans.ingest import ingest
from tenderlake.queries import setup
from tenderlake.sources import datasource
from tenderlake.sources.datasource import ScanReader, register_source
from tenderlake.sources.landing import PageLanding
from tenderlake.sources.paging import PageStatus, classify_response
from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.transports import RecordedTransport
from tests.building import collect_sorted_rows

URL = "https://api.example"


def make_fake_api():
    """Return a fake send function.

    Modality 1 returns three pages per day, 6 times out once on page 2, and 8 always fails.
    """
    requested_urls = []

    def send(url, timeout):
        requested_urls.append(url)
        query = dict(parse_qsl(urlsplit(url).query))
        modality = query.get("codigoModalidadeContratacao")
        page_num = int(query["pagina"])
        if modality == "6" and page_num == 2 and requested_urls.count(url) == 1:
            raise TimeoutError
        payload = {"data": [{"numeroControle": url}], "paginasRestantes": 3 - page_num}
        return 502 if modality == "8" else 200, json.dumps(payload)

    return send


def test_each_day_and_modality_is_scanned_in_its_own_partition(spark, tmp_path, output):
    landing = PageLanding(spark, f"{output}/pages")
    table = NoticeTable(spark, f"{output}/notices")
    reader = spark.read.format(register_source(spark, make_fake_api())).option(
        "retryDelay", 0
    )
    responses_df = reader.load(
        url=URL,
        start="20260331",
        end="20260401",
        modalities="1, 6,8",
        runId=7,
        firstScanId=20,
    )
    partitions_df = responses_df.select(
        "run_id", "scan_id", spark_partition_id()
    ).distinct()
    assert collect_sorted_rows(partitions_df) == [(7, 20 + i, i) for i in range(6)]

    report = ingest(
        RecordedTransport(landing.land(responses_df)), Request(), table, output
    )
    assert collect_sorted_rows(
        report.scans, "data_final", "modalidade", "attempts", "records", "failure"
    ) == [
        (day, *scan)
        for day in ("20260331", "20260401")
        for scan in [(1, 1, 3, None), (6, 2, 3, None), (8, 3, 0, "http_error")]
    ]
    assert table.read().count() == 12 and landing.next_ids() == (8, 26)


def test_partition_count_is_capped_for_long_date_ranges():
    reader = ScanReader.of(
        {"url": URL, "start": "20160101", "end": "20251231"}, make_fake_api()
    )
    scan_groups = [partition.value for partition in reader.partitions()]
    assert len(scan_groups) == 128 and set(map(len, scan_groups)) == {28, 29}
    assert [scan["scan_id"] for group in scan_groups for scan in group] == list(
        range(1, 3654)
    )


def test_responses_are_independent_of_partition_count():
    def read_responses(num_partitions):
        scan_options = {"start": "20260330", "end": "20260401", "modalities": "1,6,8"}
        options = {
            "url": URL,
            "retryDelay": "0",
            "maxPartitions": str(num_partitions),
        } | scan_options
        reader = ScanReader.of(options, make_fake_api())
        assert len(reader.partitions()) == num_partitions
        batches = (
            batch
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
        return [
            row
            for batch in batches
            for row in batch.drop_columns("fetched_at").to_pylist()
        ]

    assert read_responses(2) == read_responses(9) and len(read_responses(2)) == 3 * (
        3 + 5 + 3
    )
    with pytest.raises(ValueError, match="maxPartitions"):
        read_responses(0)


@pytest.mark.parametrize(
    "options, query",
    [
        ({}, "pagina=1"),
        (
            {"parameters": "uf=S%C3%A3o+X&Ano=1&Ano=2"},
            "Ano=1&Ano=2&pagina=1&uf=S%C3%A3o+X",
        ),
        (
            {"start": "20260101", "end": "20260301", "splitByDay": False},
            "dataFinal=20260301&dataInicial=20260101&pagina=1",
        ),
    ],
)
def test_request_includes_only_configured_query_parameters(spark, options, query):
    reader = spark.read.format(register_source(spark, make_fake_api()))
    responses_df = reader.load(url=f"{URL}/", endpoint="/all", **options)
    assert collect_sorted_rows(responses_df.filter("pagina = 1"), "url") == [
        (f"{URL}/all?{query}",)
    ]


def test_reader_sleeps_between_retries_and_enforces_max_pages(monkeypatch):
    def read(**options):
        reader = ScanReader.of({"url": URL} | options, make_fake_api())
        return list(reader.read(*reader.partitions()))

    monkeypatch.setattr(datasource, "sleep", (delays := []).append)
    read(modalities="8")
    assert delays == [60, 60]
    with pytest.raises(ValueError, match="maxPages=2"):
        read(maxPages="2")


def test_invalid_options_are_rejected_before_any_request(spark):
    for invalid_option in (
        {"url": ""},
        {"start": "2026-04-01"},
        {"modalities": "0"},
        {"parameters": "uf"},
    ):
        with pytest.raises(ValueError):
            ScanReader.of({"url": URL} | invalid_option, make_fake_api())
    with pytest.raises(AnalysisException, match="no option .'modality'"):
        spark.read.format(register_source(spark, make_fake_api())).load(
            url=URL, modality=1
        )


def test_classify_response_matches_validate_pages_on_recorded_pages(
    spark, sample_tables, messy
):
    for folder in (sample_tables, messy):
        recorded_df = setup.pages(spark, folder)
        assert {
            page.page_id: classify_response(page) for page in recorded_df.collect()
        } == {
            page.page_id: (
                PageStatus.FAIL
                if page.problem
                else PageStatus.FINISH if page.is_last else PageStatus.GO_ON
            )
            for page in validate_pages(recorded_df).collect()
        }
