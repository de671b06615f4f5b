"""Tests for full and incremental loads of the ad fact tables."""

from datetime import date
from decimal import Decimal

import pytest

from martloom.plans import marketing, quality
from tests.support import (
    append_input_file,
    get_parquet_mtimes,
    make_raw_rows,
    rows,
    write_tables,
)


def make_ad_extract_rows(
    extract_day: str,
    clicks_by_day: dict[str | None, int],
    loaded_at: str = "",
    name: str = "Spring",
) -> list[dict]:
    """Build raw Facebook ad rows extracted on ``extract_day``. Days are given as MM-DD in 2024."""
    common_fields = {
        "campaign_id": "c",
        "campaign_name": name,
        "adset_id": "s",
        "spend": 1,
        "extracted_at": f"2024-{extract_day}",
    }
    payloads = [
        common_fields | {"date": ad_day and f"2024-{ad_day}", "clicks": clicks}
        for ad_day, clicks in clicks_by_day.items()
    ]
    return make_raw_rows(
        "raw_fb_ads", *payloads, loaded_at=f"2024-{loaded_at or extract_day}"
    )


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that appends raw rows, reruns a job on the same output, and collects columns by day."""
    data_dir = write_tables(tmp_path / "in")

    def run(job, new_rows: list[dict], *columns: str, **options) -> list[tuple]:
        append_input_file(tmp_path / "in", "raw_fb_ads", new_rows)
        result_df = job(spark, data_dir, output_dir=str(tmp_path / "out"), **options)
        return rows(result_df.selectExpr("date_format(ad_date, 'MM-dd')", *columns))

    return run


def test_both_platforms_share_schema_and_ratio_metrics(spark, tmp_path):
    google_ad = {
        "impressions": 1000,
        "clicks": 25,
        "cost_micros": 99_995_000,
        "conversions": 0,
        "conversion_value": 500,
    }
    facebook_ad = {
        "impressions": -1,
        "clicks": "8",
        "spend": "0.10",
        "actions": 4,
        "reach": 3,
    }
    data_dir = write_tables(
        tmp_path,
        raw_google_ads=make_raw_rows("raw_google_ads", google_ad),
        raw_fb_ads=make_raw_rows("raw_fb_ads", facebook_ad, None),
    )
    unified_df = marketing.unified_ad_performance(spark, data_dir)
    assert rows(
        unified_df, "platform", "cost", "reach", "ctr", "cpc", "cpm", "cpa", "roas"
    ) == [
        ("facebook_ads", None, None, 0, 0, 0, 0, 0),
        ("facebook_ads", Decimal("0.10"), 3, 0, 0.01, 0, 0.03, None),
        ("google_ads", Decimal("100.00"), None, 2.5, 4, 100, 0, 5),
    ]


def test_overlapping_extracts_are_summed_unless_deduplicated_to_latest(spark, tmp_path):
    raw_rows = make_ad_extract_rows(
        "03-03", {"03-01": 7}, name="Renamed"
    ) * 2 + make_ad_extract_rows("03-02", {"03-01": 5}, loaded_at="03-09")
    data_dir = write_tables(tmp_path, raw_fb_ads=raw_rows)
    columns = ("campaign_name", "total_clicks")
    assert rows(marketing.fct_campaign_roi(spark, data_dir), *columns) == [
        ("Renamed", 14),
        ("Spring", 5),
    ]
    assert rows(
        marketing.fct_campaign_roi(spark, data_dir, newest_pulls_only=True), *columns
    ) == [("Renamed", 7)]
    assert rows(
        marketing.ad_performance_latest_extract(spark, data_dir), "clicks", "pulls"
    ) == [(7, 2)]
    assert rows(quality.ad_fact_duplicate_keys(spark, data_dir)) == [
        (date(2024, 3, 1), "facebook_ads", "c", "s", 2, "Renamed, Spring", 3)
    ]


def test_incremental_load_appends_later_days_without_rewriting_files(load, tmp_path):
    def run(new_rows: list[dict]) -> list[tuple]:
        return load(
            marketing.fct_ad_performance_incremental,
            new_rows,
            "clicks",
            earlier_loads=(),
        )

    assert run(make_ad_extract_rows("02-20", {None: 1})) == [(None, 1)]
    assert run(make_ad_extract_rows("03-02", {"03-01": 5})) == [(None, 1), ("03-01", 5)]
    mtimes_before = get_parquet_mtimes(tmp_path / "out")
    rows_after_append = run(
        make_ad_extract_rows("03-09", {None: 1, "03-01": 6, "03-08": 2})
    )
    assert rows_after_append == run([]) == [(None, 1), ("03-01", 5), ("03-08", 2)]
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path / "out").items()
    assert load(marketing.fct_ad_performance_daily, [], "clicks") == [
        (None, 2),
        ("03-01", 11),
        ("03-08", 2),
    ]


def test_merge_applies_restatements_only_within_lookback_window(load):
    def run(new_rows: list[dict], lookback_days: int) -> list[tuple]:
        options = {"earlier_loads": (), "lookback_days": lookback_days}
        return load(
            marketing.ad_performance_lookback_merge,
            new_rows,
            "clicks",
            "last_run",
            **options,
        )

    run(
        make_ad_extract_rows("03-01", {"02-28": 1, "02-29": 1})
        + make_ad_extract_rows("03-05", {"03-01": 1, "03-02": 1}),
        3,
    )
    restated = run(
        make_ad_extract_rows("03-10", {"02-28": 2, "03-01": 2})
        + make_ad_extract_rows("03-03", {"03-02": 0, "03-03": 2}, "03-20"),
        3,
    )
    assert restated == [
        ("02-28", 1, 1),
        ("02-29", 1, 2),
        ("03-01", 2, 2),
        ("03-02", 1, 2),
        ("03-03", 2, 2),
    ]
    assert run([], 3) == restated
    assert ("02-28", 2, 3) in run([], 30)


@pytest.mark.parametrize(
    "job",
    [marketing.fct_ad_performance_incremental, marketing.ad_performance_lookback_merge],
)
def test_late_arriving_row_is_loaded_if_ad_date_qualifies(load, job):
    load(job, make_ad_extract_rows("03-10", {"02-01": 1}), earlier_loads=())
    assert load(
        job, make_ad_extract_rows("02-06", {"02-05": 2}), "clicks", earlier_loads=()
    ) == [("02-01", 1), ("02-05", 2)]
