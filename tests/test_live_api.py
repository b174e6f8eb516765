"""Test the HTTP transport with stubbed network calls."""

import io
import json
import urllib.error
import urllib.request
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest

from tenderlake.arguments import Request
from tenderlake.plans.extract import extract
from tenderlake.plans.ingest import ingest
from tenderlake.sources import transports, web
from tenderlake.sources.channels import LiveChannel
from tenderlake.sources.landing import PageLanding
from tenderlake.sources.transports import HttpTransport
from tests.building import collect_sorted_rows


def make_fake_api(log_path: Path):
    """Return a channel to a fake API whose responses depend on the start date.

    April 1 has five pages, April 2 times out once, April 3 always fails, April 4 gains a page
    during pagination, and April 5 never reaches a last page.
    """

    def send(url, timeout):
        with log_path.open("a") as file:
            file.write(f"{timeout} {url}\n")
        query = dict(parse_qsl(urlsplit(url).query))
        day = query["dataInicial"][-1]
        page_number = int(query["pagina"])
        if day == "3":
            return 502, "Bad gateway"
        if day == "2" and page_number == 2 and log_path.read_text().count(url) == 1:
            raise TimeoutError
        remaining_pages = {
            "1": 5 - page_number,
            "2": 2 - page_number,
            "4": int(page_number < 3),
            "5": 10**12,
        }[day]
        return 200, json.dumps(
            {"data": [{"numeroControle": url}], "paginasRestantes": remaining_pages}
        )

    return LiveChannel(send=send)


@pytest.mark.parametrize("read_ahead", [True, False])
def test_scans_paginate_retry_and_land_each_response_once(
    spark, tmp_path, monkeypatch, read_ahead
):
    retry_delays, log_path = [], tmp_path / "requests"
    monkeypatch.setattr(transports, "sleep", retry_delays.append)
    landing = PageLanding(spark, str(tmp_path / "landing"))
    options = {"read_ahead": read_ahead, "channel": make_fake_api(log_path)}
    transport = HttpTransport("https://api.example/base/", landing, **options)

    report = ingest(transport, Request("20260401", "20260404", 6))

    columns = ("data_final", "attempts", "used_attempt", "records", "failure")
    assert collect_sorted_rows(report.scans, *columns) == [
        ("20260401", 1, 1, 5, None),
        ("20260402", 2, 2, 2, None),
        ("20260403", 3, None, 0, "http_error"),
        ("20260404", 1, 1, 3, None),
    ]
    assert retry_delays == [60, 60]
    requests = log_path.read_text().splitlines()
    assert (
        len(requests)
        == landing.read().select("page_id").distinct().count()
        == 5 + 4 + 3 + 3
    )
    assert min(requests) == (
        "30.0 https://api.example/base/v1/contratacoes/publicacao"
        "?codigoModalidadeContratacao=6&dataFinal=20260401&dataInicial=20260401&pagina=1"
    )


@pytest.mark.parametrize("read_ahead", [True, False])
def test_exceeding_page_limit_reports_max_pages(spark, tmp_path, output, read_ahead):
    options = {
        "max_pages": 4,
        "read_ahead": read_ahead,
        "channel": make_fake_api(tmp_path / "requests"),
    }
    transport = HttpTransport(
        "https://api.example", PageLanding(spark, output), **options
    )
    with pytest.raises(ValueError, match="max_pages=4"):
        transport.fetch(Request("20260405", "20260405", 1))


def test_unsplit_window_uses_one_scan_and_increments_run_id(spark, tmp_path, output):
    options = {"split_by_day": False, "channel": make_fake_api(tmp_path / "requests")}
    transport = HttpTransport(
        "https://api.example", PageLanding(spark, output), **options
    )
    for run_id in (1, 2):
        scans_df = ingest(transport, Request("20260401", "20260409", 1)).scans
        assert collect_sorted_rows(
            scans_df, "run_id", "data_inicial", "data_final", "records"
        ) == [(run_id, "20260401", "20260409", 5)]


def test_extract_logs_requests_and_rerun_retries_only_failed_scans(
    spark, tmp_path, output
):
    log_path = tmp_path / "requests"
    request = Request("20260401", "20260402", 1)
    transport = HttpTransport(
        "https://api.example//",
        PageLanding(spark, str(tmp_path / "landing")),
        "/other",
        {"uf": "São Tomé", "tamanhoPagina": 50},
        timeout=5,
        retries=0,
        read_ahead=False,
        channel=make_fake_api(log_path),
    )
    first_run = extract(transport, transport.scans(request), output, "monday")
    assert sorted(log_path.read_text().splitlines()) == [
        f"5 {url}" for (url,) in collect_sorted_rows(first_run.requests, "url")
    ]
    assert log_path.read_text().count("&tamanhoPagina=50&uf=S%C3%A3o+Tom%C3%A9\n") == 7
    assert collect_sorted_rows(
        first_run.failed_scans, "data_final", "pagina", "http_status"
    ) == [("20260402", 2, None)]
    assert collect_sorted_rows(first_run.requests, "run_failed") == [(True,)] * 7

    second_run = extract(transport, transport.scans(request), output, "monday")
    assert (
        collect_sorted_rows(second_run.requests, "scan_failed", "run_failed")
        == [(False, False)] * 7
    )
    assert (
        len(log_path.read_text().splitlines()) == transport.landing.read().count() == 9
    )


def test_validates_url_and_parameters_before_sending(spark, output):
    landing = PageLanding(spark, output)
    with pytest.raises(ValueError, match="not an HTTP address"):
        HttpTransport("file:///etc", landing)
    transport = HttpTransport(
        "https://api.example", landing, parameters={"dataFinal": "20260409"}
    )
    with pytest.raises(ValueError, match="itself sets"):
        transport.fetch(Request("20260401", "20260402"))


def make_logging_channel(log_path: Path, get_page_response):
    def send(url, timeout):
        with log_path.open("a") as file:
            file.write(f"{url}\n")
        return get_page_response(int(dict(parse_qsl(urlsplit(url).query))["pagina"]))

    return LiveChannel(send=send)


@pytest.mark.parametrize(
    "options, requests", [({}, 6), ({"read_ahead": True, "retries": 0}, 50)]
)
def test_pagination_stops_at_failed_page_unless_read_ahead_is_enabled(
    spark, tmp_path, options, requests
):
    log_path = tmp_path / "requests"
    landing = PageLanding(spark, str(tmp_path / "landing"))
    api = make_logging_channel(
        log_path,
        lambda n: (502 if n == 2 else 200, f'{{"paginasRestantes": {50 - n}}}'),
    )
    transport = HttpTransport(
        "https://api.example", landing, retry_delay=0, channel=api, **options
    )
    assert (
        transport.fetch(Request()).count()
        == len(log_path.read_text().splitlines())
        == requests
    )


def test_extract_omits_unset_window_and_separates_runs_by_endpoint_and_parameters(
    spark, tmp_path, output
):
    log_path = tmp_path / "requests"
    landing = PageLanding(spark, str(tmp_path / "landing"))
    api = make_logging_channel(log_path, lambda _: (204, ""))
    for endpoint, uf in [
        ("/one", "SP"),
        ("/one", "SP"),
        ("/two", "SP"),
        ("/two", "RJ"),
    ]:
        transport = HttpTransport(
            "https://a.example", landing, endpoint, {"uf": uf}, channel=api
        )
        requests_df = extract(
            transport, transport.scans(Request()), output, "monday"
        ).requests
        assert collect_sorted_rows(requests_df, "url") == [
            (f"https://a.example{endpoint}?pagina=1&uf={uf}",)
        ]
    assert len(log_path.read_text().splitlines()) == 3


def test_request_has_one_scan_per_day_and_procurement_method(spark, output):
    transport = HttpTransport("https://api.example", PageLanding(spark, output))
    assert collect_sorted_rows(
        transport.scans(Request("20260228", "20260301", (6, 1, 6)))
    ) == [
        (1, 1, "20260228", "20260228", 6),
        (2, 1, "20260228", "20260228", 1),
        (3, 1, "20260301", "20260301", 6),
        (4, 1, "20260301", "20260301", 1),
    ]
    assert collect_sorted_rows(transport.scans(Request(end="20260301"))) == [
        (1, 1, None, "20260301", None)
    ]


def test_send_returns_error_statuses_instead_of_raising(monkeypatch):
    def raise_http_error(request, timeout):
        assert (request.get_method(), request.data, timeout) == (
            "POST",
            "é".encode(),
            5,
        )
        assert request.get_header("X-token") == "made up" and not request.headers
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {}, io.BytesIO("já".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    response = web.send(
        "https://api.example", timeout=5, body="é", headers={"x-token": "made up"}
    )
    assert response == (429, "já")
