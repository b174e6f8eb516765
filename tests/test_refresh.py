"""Tests for refreshing open notices against a stubbed HTTP endpoint."""

import json
from urllib.parse import parse_qsl, urlsplit

import pytest

from tenderlake.plans.refresh import refresh_open_notices
from tenderlake.schema import DEADLINE, KEY
from tenderlake.sources.channels import LiveChannel
from tenderlake.sources.landing import PageLanding
from tenderlake.sources.tables import NoticeTable
from tenderlake.sources.transports import HttpTransport
from tests.building import FOOD, NOW, notice, collect_sorted_rows, sent, stored

MAY, JUNE = "2026-05-01", "2026-06-01"


def endpoint(spark, tmp_path, pages_by_key, **options):
    """Build a transport that serves stubbed pages for each key.

    A None page returns HTTP 502. Unlisted keys return a single empty page.
    """

    def send(url, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        pages = pages_by_key.get(query["numeroControle"], [[]])
        page_number = int(query["pagina"])
        body = {
            "data": pages[page_number - 1],
            "paginasRestantes": len(pages) - page_number,
        }
        return 502 if body["data"] is None else 200, json.dumps(body)

    landing = PageLanding(spark, str(tmp_path / "landing"))
    channel = LiveChannel(send=send)
    return HttpTransport(
        "https://api.example",
        landing,
        "/one",
        retries=1,
        retry_delay=0,
        channel=channel,
        **options,
    )


@pytest.mark.parametrize("read_ahead", [False, True])
def test_refresh_fetches_and_updates_only_open_notices(
    spark, tmp_path, output, read_ahead
):
    deadlines = dict.fromkeys(["moved 1/2", "same", "gone", "down", None], MAY)
    deadlines |= {"closed": "2026-04-06T11:59:59", "undated": "31/12/2026"}
    seed = [notice(key, "x", FOOD, **{DEADLINE: deadlines[key]}) for key in deadlines]
    table = NoticeTable(spark, str(tmp_path / "notices"), rows_per_file=1)
    before_df = table.replace(stored(spark, *seed).drop("store_id"))

    def make_api_record(key, deadline):
        return sent(key, "x", dataEncerramentoProposta=deadline)

    pages_by_key = {
        "moved 1/2": [
            [make_api_record("moved 1/2", "2026-05-09")],
            [make_api_record(" moved 1/2", JUNE)],
        ],
        "same": [
            [
                make_api_record("same", MAY),
                make_api_record("closed", JUNE),
                make_api_record("new", JUNE),
                {},
            ]
        ],
        "down": [[make_api_record("down", JUNE)], None],
    }
    transport = endpoint(spark, tmp_path, pages_by_key, read_ahead=read_ahead)
    refresh = refresh_open_notices(transport, table, output, NOW)

    format_url = "https://api.example/one?numeroControle={}&pagina={}".format
    columns = (
        KEY,
        "requests",
        "last_url",
        "records",
        "outcome",
        "old_deadline",
        DEADLINE,
    )
    assert collect_sorted_rows(refresh.notices, *columns) == [
        ("down", 4, format_url("down", 2), 0, "failed", MAY, MAY),
        ("gone", 1, format_url("gone", 1), 0, "not_found", MAY, MAY),
        ("moved 1/2", 2, format_url("moved+1%2F2", 2), 2, "updated", MAY, JUNE),
        ("same", 1, format_url("same", 1), 1, "unchanged", MAY, MAY),
    ]
    assert collect_sorted_rows(refresh.summary) == [(1, 1, 1, 1, 1)]
    assert collect_sorted_rows(refresh.load.failed_scans, "failure") == [
        ("http_error",)
    ]
    assert transport.landing.read().count() == 8
    after_df = table.read()
    assert collect_sorted_rows(after_df.exceptAll(before_df), KEY, "segmento_mei") == [
        ("moved 1/2", FOOD)
    ]
    assert (
        after_df.count() == 7
        and len(set(before_df.inputFiles()) - set(after_df.inputFiles())) == 2
    )


def test_refresh_rejects_key_as_fixed_query_parameter(spark, tmp_path, output):
    transport = endpoint(spark, tmp_path, {}, parameters={"numeroControle": "A"})
    with pytest.raises(ValueError, match="itself sets"):
        refresh_open_notices(
            transport, NoticeTable(spark, f"{output}/notices"), output, NOW
        )
    assert not list(tmp_path.iterdir())
