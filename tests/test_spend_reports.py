"""Tests for the ad spend reports against hand-calculated results."""

from datetime import date
from decimal import Decimal

from martloom.plans import campaign_analytics, quality, reports
from tests.support import at, make_raw_rows, rows, write_tables


def make_ad_rows(
    month_day: str | None, spend, loaded_at: str = "2024-01-01", **fields
) -> list[dict]:
    """Return a list with one raw Facebook Ads row for the given day (MM-DD) in 2024."""
    payload = {
        "date": month_day and f"2024-{month_day}",
        "campaign_id": "c",
        "adset_id": "s",
        "spend": spend,
    }
    return make_raw_rows("raw_fb_ads", payload | fields, loaded_at=loaded_at)


def test_dashboard_headline_covers_24h_changes_and_month_to_date_spend(spark, tmp_path):
    load_times = [
        "2024-03-09 11:59:59",
        "2024-03-09 12:00",
        "2024-03-10 11:59:59",
        "2024-03-10 12:00",
    ]
    changes = [
        row
        for time in load_times
        for row in make_raw_rows(
            "raw_crm_customers", {"customer_id": 1}, loaded_at=time
        )
    ]
    ads = (
        make_ad_rows("02-29", 99)
        + make_ad_rows("03-01", 5, action_values=1)
        + make_ad_rows("03-10", 3)
        + make_ad_rows("03-11", 99)
        + make_ad_rows(None, 99)
    )
    data_dir = write_tables(tmp_path, raw_crm_customers=changes * 3, raw_fb_ads=ads)
    assert rows(
        reports.dashboard_headline(spark, data_dir, as_of=at("2024-03-10 12:00"))
    ) == [(1, 0.25, 8, 0.13)]


def test_top_campaigns_break_rounded_roas_ties_by_name_with_nulls_last(spark, tmp_path):
    revenue_by_campaign = {
        "b": 5004,
        "a": 4996,
        None: 5000,
        "Z": 5000,
        "weak": 10,
        "unknown": None,
    }
    ads = [
        row
        for name, revenue in revenue_by_campaign.items()
        for row in make_ad_rows(
            "03-01", 1000, campaign_name=name, action_values=revenue
        )
    ]
    assert rows(
        reports.top_campaigns_by_roas(
            spark, write_tables(tmp_path, raw_fb_ads=ads)
        ).drop("platform")
    ) == [
        (1, "Z", 5.0, "excellent"),
        (2, "a", 5.0, "good"),
        (3, "b", 5.0, "excellent"),
        (4, None, 5.0, "excellent"),
        (5, "weak", 0.01, "underperforming"),
    ]


def test_rolling_window_uses_calendar_days_and_spike_requires_five_baseline_days(
    spark, tmp_path
):
    spend_by_day = {
        "01": 1,
        "02": 1,
        "03": None,
        "04": 1,
        "05": 7,
        "08": 6,
        "15": 8.01,
        "19": 50,
    }
    ads = [
        row
        for day, cost in spend_by_day.items()
        for row in make_ad_rows(f"03-{day}", cost, action_values=3)
    ]
    rolling_df = campaign_analytics.campaign_rolling_performance(
        spark, write_tables(tmp_path, raw_fb_ads=ads)
    )
    assert rows(
        rolling_df.filter("day(ad_date) >= 5"),
        "cost_to_date",
        "cost_7d",
        "roas_7d",
        "spend_spike",
    ) == [
        (10, 10, 1.5, False),
        (16, 15, 1.0, False),
        (Decimal("24.01"), Decimal("8.01"), 3 / 8.01, True),
        (Decimal("74.01"), Decimal("58.01"), 6 / 58.01, False),
    ]


def test_restatements_compare_each_extract_with_final_extract_for_ad_date(
    spark, tmp_path
):
    ads = [
        *make_ad_rows("03-01", 99, actions=1, extracted_at="2024-03-02T23:00:00"),
        *make_ad_rows(
            "03-01", 4, "2024-03-20", actions=1, extracted_at="2024-03-02T23:00:00"
        ),
        *make_ad_rows("03-01", 5, actions=2, extracted_at="2024-03-09"),
        *make_ad_rows("03-01", 7, extracted_at="2024-03-16"),
        *make_ad_rows("03-08", 1, actions=0, extracted_at="2024-03-09"),
    ]
    assert rows(
        campaign_analytics.ad_metric_restatements(
            spark, write_tables(tmp_path, raw_fb_ads=ads)
        )
    ) == [
        ("facebook_ads", 1, 2, 1, 5, 6, 1.0, 2.0),
        ("facebook_ads", 8, 1, 0, 5, 5, 2.0, 2.0),
    ]


def test_incremental_drift_lists_dates_with_late_arriving_rows(spark, tmp_path):
    initial_rows = make_ad_rows("03-02", 1, "2024-03-05") + make_ad_rows(
        "03-03", 2, "2024-03-05"
    )
    late_rows = [
        row
        for day in ("03-01", "03-03", "03-04", None)
        for row in make_ad_rows(day, 4, "2024-04-01")
    ]
    data_dir = write_tables(tmp_path, raw_fb_ads=initial_rows + late_rows)
    assert rows(
        quality.ad_incremental_drift(
            spark, data_dir, earlier_loads=[at("2024-04-01")]
        ).drop("platform")
    ) == [
        (date(2024, 3, 1), 1, 0, 4, 0, 4),
        (date(2024, 3, 3), 1, 1, 6, 2, 4),
    ]
