"""Tests for the customer dimension and buyer analytics, using a small synthetic dataset."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from martloom.plans import (
    campaign_analytics,
    customer_analytics,
    customers,
    quality,
    reports,
    staging,
)
from tests.brute_force import cluster_roots
from tests.support import make_raw_rows, rows, run_reference_sql, write_tables


def order(
    order_id: int | None, email: str | None, order_date: str, amount, **overrides
) -> dict:
    payload = {
        "order_id": order_id,
        "customer_email": email,
        "order_date": order_date,
        "total_amount": amount,
    }
    return payload | {"status": "completed"} | overrides


def make_campaign_response(
    campaign_id: str | None, responded_at: str, customer_id: str = "ann"
) -> dict:
    return {
        "customer_id": customer_id,
        "campaign_id": campaign_id,
        "responded_at": responded_at,
    }


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    customer_payloads = [
        {"customer_id": "ann", "email": "old@shop.example", "company": "Forgotten"},
        {
            "customer_id": "ann",
            "email": "Änn@shop.example",
            "first_name": "Ann",
            "created_at": "2024-12-18T23:59:59Z",
        },
        {"customer_id": "bob", "email": "bob@shop.example", "__deleted": "true"},
        {"customer_id": "cy", "first_name": "Cy", "last_name": "Lee"},
        "not json",
    ]
    orders = [
        order(1, "änn@shop.example", "2024-11-20", 200, channel="web"),
        order(2, "änn@shop.example", "2024-10-01", "100.00", channel="app"),
        order(3, "ÄNN@shop.example", "2024-01-01", 900),
        order(4, "änn@shop.example", "2024-12-01", 50),
        order(4, "änn@shop.example", "2024-12-01", 50, status="refunded"),
        order(5, None, "2024-12-01", 70),
        order(6, "bob@shop.example", "2024-12-01", "n/a"),
    ]
    line_items = [
        {
            "order_item_id": 1,
            "order_id": 1,
            "product_id": "p",
            "quantity": 1,
            "unit_price": 200,
        },
        {
            "order_item_id": 2,
            "order_id": 2,
            "product_id": "p",
            "quantity": -3,
            "unit_price": 0.35,
            "discount": 0.5,
        },
        {
            "order_item_id": 3,
            "order_id": 2,
            "product_id": "p",
            "quantity": 2**31 - 1,
            "unit_price": 9999999999.99,
        },
        {"order_item_id": 4, "order_id": 99},
    ]
    responses = [
        make_campaign_response("too_early", "2024-10-20T23:59:59"),
        *[make_campaign_response("first", "2024-10-21T00:00:00")] * 2,
        make_campaign_response("tie_a", "2024-11-20T23:00:00"),
        make_campaign_response("tie_b", "2024-11-20T23:00:00"),
        make_campaign_response("first", "2024-11-01T00:00:00"),
        make_campaign_response(None, "2024-11-20T23:30:00"),
    ]
    payloads_by_table = {
        "raw_crm_customers": customer_payloads,
        "raw_ecom_orders": orders,
        "raw_ecom_order_items": line_items,
        "raw_crm_campaign_responses": responses,
    }
    tables = {
        name: make_raw_rows(name, *payloads)
        for name, payloads in payloads_by_table.items()
    }
    return write_tables(tmp_path_factory.mktemp("shop"), **tables)


def test_staging_registers_view_with_latest_row_per_customer(spark, shop_dir):
    staging.stg_crm_customers(spark, shop_dir)
    assert rows(
        spark.sql("SELECT customer_id, email, company FROM stg_crm_customers")
    ) == [
        (None, None, None),
        ("ann", "Änn@shop.example", None),
        ("bob", "bob@shop.example", None),
        ("cy", None, None),
    ]


def test_line_totals_round_half_away_from_zero_and_are_null_on_overflow(
    spark, shop_dir
):
    totals = rows(
        staging.stg_ecom_order_items(spark, shop_dir), "order_item_id", "line_total"
    )
    assert totals == [("1", 200), ("2", Decimal("-0.53")), ("3", None), ("4", None)]


def test_order_summary_counts_line_items_and_products_per_order(spark, shop_dir):
    summary_df = customers.customer_order_summary(spark, shop_dir).drop(
        "first_order_date", "last_order_date"
    )
    assert rows(summary_df) == [
        (None, 1, 70, 70, 0, None, None, "", ""),
        ("bob@shop.example", 1, None, None, 0, None, None, "", ""),
        ("ÄNN@shop.example", 1, 900, 900, 0, None, None, "", ""),
        ("änn@shop.example", 2, 300, 150, 50, 3, 2, "app, web", ""),
    ]


def test_customer_dimension_has_one_row_per_email_case_variant(spark, shop_dir):
    dimension_df = customers.dim_customer_360(spark, shop_dir)
    columns = ("customer_id", "lifetime_revenue", "full_name", "tenure_days")
    assert rows(
        dimension_df, *columns, "engagement_status", "customer_health_score"
    ) == [
        (None, 0, None, None, "never_purchased", 0),
        ("ann", 300, None, 2, "active", 54),
        ("ann", 900, None, 2, "churned", 35),
        ("bob", 0, None, None, "active", 25),
        ("cy", 0, "Cy Lee", None, "never_purchased", 0),
    ]
    failed_df = quality.data_test_suite(spark, shop_dir).filter("status = 'fail'")
    assert rows(failed_df, "column_name", "test", "failures") == [
        ("customer_id", "not_null", 1),
        ("customer_id", "unique", 1),
    ]


def test_cleanup_options_yield_one_row_per_non_deleted_customer(spark, shop_dir):
    options = {
        "as_of": date(2024, 12, 21),
        "drop_deleted": True,
        "normalize_email": True,
    }
    dimension_df = customers.dim_customer_360(spark, shop_dir, **options)
    assert rows(
        dimension_df, "customer_id", "total_orders", "value_tier", "engagement_status"
    ) == [
        ("ann", 3, "gold", "cooling"),
        ("cy", 0, "prospect", "never_purchased"),
    ]


def test_value_tier_report_includes_empty_tiers(spark, shop_dir):
    assert {("platinum", 0, None), ("silver", 2, 44.5)} <= set(
        rows(reports.value_tier_report(spark, shop_dir))
    )


def test_purchases_are_numbered_per_buyer(spark, shop_dir):
    purchases_df = customers.fct_purchases(spark, shop_dir)
    assert rows(
        purchases_df, "order_id", "customer_id", "purchase_no", "days_since_previous"
    ) == [
        ("1", "ann", 3, 50),
        ("2", "ann", 2, 274),
        ("3", "ann", 1, None),
        ("5", None, None, None),
    ]


def test_attribution_window_is_thirty_calendar_days(spark, shop_dir):
    attributed_df = campaign_analytics.purchase_last_touch(spark, shop_dir).dropna(
        subset="campaign_id"
    )
    assert rows(attributed_df, "order_id", "campaign_id", "days_to_purchase") == [
        ("1", "tie_b", 0)
    ]
    assert rows(campaign_analytics.campaign_multi_touch_credit(spark, shop_dir)) == [
        ("first", 1, 200, 0, 100),
        ("tie_a", 1, 0, 0, 50),
        ("tie_b", 1, 0, 200, 50),
    ]


def test_identity_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    ids_by_email = defaultdict(set)
    for customer_id, email in rows(
        run_reference_sql("customer_rows", sample_dir), "customer_id", "email"
    ):
        if customer_id is not None:
            normalized_email = (email or "").strip(" ").lower()
            ids_by_email[normalized_email or ("alone", customer_id)].add(customer_id)
    roots = cluster_roots(ids_by_email.values())
    cluster_sizes = Counter(roots.values())
    assert max(cluster_sizes.values()) > 2
    clusters_df = customer_analytics.customer_identity_clusters(spark, sample_dir)
    assert rows(clusters_df) == sorted(
        (member, root, cluster_sizes[root]) for member, root in roots.items()
    )
