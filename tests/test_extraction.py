"""Tests for publishing messages from stored API responses. The responses and their errors are synthetic."""

import json
import logging

import pytest
from martloom.plans.warehouse import api_to_campaign_roi
from martloom.sinks.tables import Table
from tests.support import serialize_payload, at, rows, write_tables


def make_api_page(
    feed: str,
    pull_id: int,
    body,
    attempt: int = 1,
    page_no: int = 1,
    status: int | None = 200,
) -> dict:
    return {
        "feed": feed,
        "pull_id": pull_id,
        "attempt": attempt,
        "page_no": page_no,
        "requested_at": at(f"2025-02-11 05:{attempt:02d}:{page_no:02d}"),
        "http_status": status,
        "body": serialize_payload(body),
    }


def make_insights_response(*records: dict, more: bool = False) -> dict:
    defaults = {"date_start": "2025-02-10", "campaign_id": 7, "campaign_name": "Spring"}
    defaults |= {
        "adset_id": "s",
        "adset_name": "S",
        "impressions": "100",
        "clicks": 4,
        "spend": "2.505",
    }
    return {
        "data": [defaults | record for record in records],
        "paging": {"next": "more" if more else ""},
    }


def make_traffic_report(campaign: str, *metrics: str) -> dict:
    dimensions = [{"value": value} for value in ("20250203", "google", "cpc", campaign)]
    return {
        "rows": [
            {
                "dimensionValues": dimensions,
                "metricValues": [{"value": value} for value in metrics],
            }
        ]
    }


SEARCH_RESULT = {
    "segments": {"date": "2025-02-09"},
    "campaign": {"id": 90071992547409931, "name": "Brand"},
    "adGroup": {"id": "g", "name": "G"},
    "metrics": {
        "impressions": "10",
        "clicks": 2,
        "costMicros": "1005000",
        "conversions": 0.5,
        "conversionsValue": 9,
    },
}
CONVERSIONS = [
    {"action_type": "offsite_conversion", "value": "2"},
    {"action_type": "link_click", "value": "n/a"},
    {"action_type": "offsite_conversion"},
    {"action_type": "offsite_conversion", "value": 3},
]
PAGES = [
    make_api_page("fb_ads", 1, make_insights_response({}, more=True)),
    make_api_page("fb_ads", 1, None, page_no=2, status=None),
    make_api_page(
        "fb_ads",
        1,
        make_insights_response(
            {"actions": CONVERSIONS, "action_values": CONVERSIONS}, more=True
        ),
        attempt=2,
    ),
    *[
        make_api_page(
            "fb_ads",
            1,
            make_insights_response({"reach": 9}, {"reach": 9}),
            attempt=2,
            page_no=2,
        )
    ]
    * 2,
    make_api_page("fb_ads", 1, make_insights_response({}), attempt=3),
    make_api_page("fb_ads", 2, make_insights_response({}, more=True)),
    make_api_page("fb_ads", 2, make_insights_response({}), attempt=2, page_no=2),
    make_api_page(
        "fb_ads",
        2,
        make_insights_response({}, {"date_start": "2020-01-01", "clicks": "n/a"}),
        attempt=3,
    ),
    make_api_page(
        "fb_ads",
        3,
        make_insights_response(
            *({"date_start": day} for day in ("2025-02-02", "2025-02-11", "soon"))
        ),
    ),
    make_api_page("google_ads", 1, {"results": [SEARCH_RESULT]}),
    make_api_page("google_ads", 1, '[{"results":[', attempt=2),
    make_api_page(
        "google_ads",
        1,
        [{"results": [SEARCH_RESULT]}, {}, {"results": [SEARCH_RESULT]}],
        attempt=3,
    ),
    make_api_page(
        "ga_sessions",
        1,
        make_traffic_report("(not set)", "5", "4", "3", "9", "0.25", "61.5", "1"),
    ),
    make_api_page("ga_sessions", 2, make_traffic_report("Short", "5", "4")),
    make_api_page("ga_sessions", 3, {}),
    make_api_page("radio", 1, {}),
]


@pytest.fixture
def pages_dir(tmp_path) -> str:
    return write_tables(tmp_path / "in", api_pages=PAGES)


def test_feed_write_failure_does_not_block_other_feeds(
    spark, pages_dir, tmp_path, caplog
):
    (tmp_path / "topics").mkdir()
    (tmp_path / "topics" / "marketing.google_ads").write_text(
        "A file is in the way of the topic's folder."
    )
    with caplog.at_level(logging.INFO, "martloom"), pytest.raises(
        ExceptionGroup, match="google_ads"
    ):
        api_to_campaign_roi(spark, pages_dir, output_dir=str(tmp_path))
    roi_df = Table(spark, f"{tmp_path}/fct_campaign_roi").read()
    assert rows(
        roi_df.selectExpr("campaign_name", "string(total_spend)", "total_clicks")
    ) == [("Spring", "7.53", 12)]
    assert "The feed google_ads failed" in caplog.text
    assert "Published 3 records to marketing.fb_ads" in caplog.text
