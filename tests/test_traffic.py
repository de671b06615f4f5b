"""Tests for web traffic and channel attribution against hand-calculated results."""

from datetime import date

import pytest

from martloom.plans import campaign_analytics, marketing, staging
from tests.support import at, make_raw_rows, rows, write_tables

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


@pytest.fixture
def traffic(tmp_path):
    """Return a function that writes traffic records (dated 2024-03-01 by default) and any additional tables."""

    def write_traffic(*payloads, **extra_tables) -> str:
        dated_payloads = [
            {"date": "20240301"} | payload if isinstance(payload, dict) else payload
            for payload in payloads
        ]
        return write_tables(
            tmp_path,
            raw_ga_sessions=make_raw_rows("raw_ga_sessions", *dated_payloads),
            **extra_tables
        )

    return write_traffic


def test_staging_keeps_all_records_and_nulls_unparseable_values(spark, traffic):
    valid_payload = {
        "source": " Bing",
        "campaign": "",
        "sessions": "12",
        "bounce_rate": "0.5",
    }
    data_dir = traffic(
        valid_payload,
        valid_payload,
        {"date": "2024-02-30", "sessions": "n/a"},
        {"date": 19814},
        "[]",
        None,
    )
    staged_df = staging.stg_ga_sessions(spark, data_dir)
    assert rows(
        staged_df, "session_date", "source", "campaign", "sessions", "bounce_rate"
    ) == [
        *[(None,) * 5] * 3,
        *[(MARCH, " Bing", "", 12, 0.5)] * 2,
        (APRIL, None, None, None, None),
    ]
    assert set(rows(staged_df, "loaded_at")) == {(at("2024-01-01"),)}


def test_attribution_fact_sums_duplicate_keys_and_rounds_half_away_from_zero(
    spark, traffic
):
    paid_source = {"source": "facebook", "medium": "cpc"}
    data_dir = traffic(
        paid_source
        | {
            "sessions": 1,
            "users": 3,
            "pageviews": 1,
            "goal_completions": 1,
            "bounce_rate": 1.0,
        },
        paid_source | {"sessions": 127, "pageviews": 15, "bounce_rate": 0.5},
        {"source": "linkedin", "medium": "email", "sessions": 4, "users": 0},
        {
            "source": "(direct)",
            "medium": "CPC",
            "sessions": 0,
            "users": 2,
            "goal_completions": 3,
        },
        {},
    )
    metric_columns = (
        "sessions",
        "avg_bounce_rate",
        "conversion_rate",
        "sessions_per_user",
        "pages_per_session",
    )
    assert rows(
        marketing.fct_marketing_attribution(spark, data_dir),
        "channel_group",
        *metric_columns
    ) == [
        ("direct", 0, None, 0, 0, 0),
        ("other", None, None, 0, 0, 0),
        ("paid_search", 128, 0.75, 0.7813, 42.67, 0.13),
        ("paid_social", 4, None, None, 0, None),
    ]


def test_latest_extract_replaces_entire_row_and_distinguishes_null_from_empty_key(
    spark, traffic
):
    data_dir = traffic(
        {"campaign": "a", "sessions": 1, "users": 1, "extracted_at": "2024-03-09"},
        {"campaign": "a", "sessions": 2, "extracted_at": "2024-03-09"},
        {"campaign": "a", "sessions": 3, "users": 3, "extracted_at": "2024-03-02"},
        {"campaign": "a", "sessions": 4, "extracted_at": "soon"},
        {"campaign": "", "sessions": 5},
        {"sessions": 6},
        {"date": None, "sessions": 7},
    )
    latest_df = marketing.attribution_latest_extract(spark, data_dir)
    assert rows(latest_df, "campaign", "sessions", "users") == [
        (None, 6, None),
        ("", 5, None),
        ("a", 2, None),
    ]


def test_monthly_rollup_weights_bounce_rate_by_sessions(spark, traffic):
    data_dir = traffic(
        {"medium": "email", "sessions": 30, "bounce_rate": 0.5, "goal_completions": 3},
        {"medium": "email", "date": "20240331", "sessions": 10, "bounce_rate": 1.0},
        {"medium": "email", "date": "20240401", "sessions": 60},
        {"date": "20240401", "sessions": 0, "bounce_rate": 0.2, "goal_completions": 1},
    )
    assert rows(campaign_analytics.channel_monthly_rollup(spark, data_dir)) == [
        ("channel", None, "email", 100, 0, 3, 3.0, 0.625),
        ("channel", None, "other", 0, 0, 1, 0.0, None),
        ("month", MARCH, None, 40, 0, 3, 7.5, 0.625),
        ("month", APRIL, None, 60, 0, 1, pytest.approx(100 / 60), None),
        ("month_channel", MARCH, "email", 40, 0, 3, 7.5, 0.625),
        ("month_channel", APRIL, "email", 60, 0, 0, 0.0, None),
        ("month_channel", APRIL, "other", 0, 0, 1, 0.0, None),
        ("total", None, None, 100, 0, 4, 4.0, 0.625),
    ]


def test_spend_joins_paid_sessions_on_campaign_name_without_fanout(spark, traffic):
    ad_sets = [("Sale", 6), ("SALE", 4), ("Sale ", 3), (None, 9)]
    ads = [
        {
            "date": "2024-03-01",
            "campaign_id": "c",
            "adset_id": adset_id,
            "campaign_name": name,
            "spend": spend,
        }
        for adset_id, (name, spend) in enumerate(ad_sets)
    ]
    data_dir = traffic(
        {"campaign": "sale", "medium": "cpc", "sessions": 3, "goal_completions": 1},
        {"campaign": "Sale", "medium": "paid_social", "sessions": 1},
        {"campaign": "sale", "medium": "email", "sessions": 50},
        {"campaign": "free", "medium": "cpc", "sessions": 2},
        raw_fb_ads=make_raw_rows("raw_fb_ads", *ads),
    )
    assert rows(
        campaign_analytics.campaign_spend_to_sessions(spark, data_dir).drop(
            "activity_date", "clicks"
        )
    ) == [
        ("free", "sessions_only", None, 2, None, None),
        ("sale", "both", 10, 4, 1, 2.5),
        ("sale ", "ads_only", 3, None, None, None),
    ]
