"""All recorded responses in this file, including the malformed ones, are synthetic test data."""

from pyspark.sql.functions import input_file_name

from tenderlake.sources.channels import RecordedChannel
from tenderlake.sources.landing import PageLanding
from tenderlake.sources.transports import SCAN, HttpTransport
from tests.building import body, page, pages


def test_replay_splits_long_scan_across_tasks_and_stops_at_last_or_failed_page(
    spark, output
):
    non_final_body = body(left=1)
    recorded_df = pages(
        spark,
        *(page(body(left=400 - page_num), page_num) for page_num in range(1, 411)),
        *(page(non_final_body, page_num, scan_id=2) for page_num in (1, 2, 4, 5)),
        page("{", 2, scan_id=3),
        *(page(non_final_body, page_num, scan_id=3) for page_num in (1, 2, 3)),
        *(page(non_final_body, page_num, scan_id=4) for page_num in (2, 3)),
    )
    transport = HttpTransport(
        "https://source.example",
        PageLanding(spark, output),
        retries=0,
        read_ahead=False,
        channel=RecordedChannel(recorded_df),
    )
    with transport.responses(recorded_df.select(*SCAN).distinct()) as (
        responses_df,
        failed_df,
    ):
        # Each task writes its responses to a separate file, so the file name identifies the task.
        rows = responses_df.select(
            "scan_id", "pagina", input_file_name().alias("file")
        ).collect()
        assert sorted(row.scan_id for row in failed_df.collect()) == [2, 3, 4]
    last_pages = {1: 400, 2: 3, 3: 2, 4: 1}
    assert sorted(row[:2] for row in rows) == [
        (scan_id, page_num)
        for scan_id, last_page in last_pages.items()
        for page_num in range(1, last_page + 1)
    ]
    files = [row.file for row in rows if row.scan_id == 1]
    assert max(map(files.count, set(files))) < 100
