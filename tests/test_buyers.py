"""Tests for order and customer analytics and data quality checks, using hand-computed expected results."""

from datetime import date
from decimal import Decimal

from martloom.plans import campaign_analytics, customer_analytics, quality
from tests.support import at, make_raw_rows, rows, write_tables

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def orders(
    *order_specs: tuple, status: str = "completed", first_id: int = 0, **raw_row_kwargs
) -> list[dict]:
    """Build raw order rows from (email, MM-DD date in 2024, amount) tuples."""
    payloads = [
        {
            "order_id": order_id,
            "customer_email": email,
            "order_date": f"2024-{day}",
            "total_amount": amount,
        }
        for order_id, (email, day, amount) in enumerate(order_specs, first_id)
    ]
    return make_raw_rows(
        "raw_ecom_orders",
        *(payload | {"status": status} for payload in payloads),
        **raw_row_kwargs,
    )


def make_customer_versions(*changes: tuple[str, str, str | None]) -> list[dict]:
    """Build raw customer rows from (ID, update time in 2024, lifecycle stage) tuples, using the ID as the email."""
    payloads = [
        {
            "customer_id": customer_id,
            "email": customer_id,
            "updated_at": f"2024-{time}",
            "lifecycle_stage": stage,
        }
        for customer_id, time, stage in changes
    ]
    return make_raw_rows("raw_crm_customers", *payloads)


def test_rfm_scores_count_strictly_lower_ranked_buyers(spark, tmp_path):
    order_specs = [
        ("A", "03-01", 5),
        ("a", "03-12", 5),
        ("b", "03-10", 10),
        ("c", "03-10", -1),
        ("d", "02-29", 99),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_ecom_orders=orders(*order_specs, ("", "03-01", 1), ("e", "03-01", None)),
    )
    assert rows(
        customer_analytics.rfm_scores(spark, data_dir, as_of=date(2024, 3, 10))
    ) == [
        ("a", -2, 2, 10, 4, 4, 2),
        ("b", 0, 1, 10, 2, 1, 2),
        ("c", 0, 1, -1, 2, 1, 1),
        ("d", 10, 1, 99, 1, 1, 4),
    ]


def test_cohort_retention_groups_by_calendar_month_and_skips_empty_months(
    spark, tmp_path
):
    order_specs = [
        ("a", "01-31", 10),
        ("b", "01-01", 20),
        ("A", "03-01", 4),
        ("a", "03-31", 6),
        ("c", "02-01", 7),
    ]
    data_dir = write_tables(
        tmp_path, raw_ecom_orders=orders(*order_specs, (None, "01-01", 99))
    )
    assert rows(customer_analytics.cohort_retention(spark, data_dir)) == [
        (JANUARY, 0, 2, 2, 1.0, 30, 15.0),
        (JANUARY, 2, 2, 1, 0.5, 10, 20.0),
        (FEBRUARY, 0, 1, 1, 1.0, 7, 7.0),
    ]


def test_value_tiers_upgrade_at_threshold_and_downgrade_after_refund(spark, tmp_path):
    old_orders = orders(
        ("a", "01-01", 5000),
        ("b", "01-01", 249.99),
        ("c", "01-01", 1000),
        loaded_at="2024-06-30 23:59:59",
    )
    new_orders = orders(
        ("B", "07-01", 0.01),
        ("d", "07-01", 0),
        (None, "07-01", 9),
        first_id=10,
        loaded_at="2024-07-01",
    )
    refund = orders(("a", "01-01", 5000), status="refunded", loaded_at="2024-08-01")
    data_dir = write_tables(tmp_path, raw_ecom_orders=old_orders + new_orders + refund)
    assert rows(
        customer_analytics.value_tier_migration(spark, data_dir, since=at("2024-07-01"))
    ) == [
        ("bronze", "silver", 1, Decimal("0.01")),
        ("gold", "gold", 1, 0),
        ("platinum", "prospect", 1, -5000),
        ("prospect", "prospect", 1, 0),
    ]


def test_stage_duration_spans_first_version_to_next_stage(spark, tmp_path):
    stage_history = [
        ("01-01", "lead"),
        ("01-02", None),
        ("01-03", "lead"),
        ("01-04", "won"),
        ("01-05", "lead"),
    ]
    changes = [
        ("a", *version) for version in [*stage_history, ("01-05T12:00:00", "won")]
    ]
    changes += [
        ("b", "01-01", "lead"),
        ("b", "01-02", "won"),
        ("c", "01-01", "lead"),
        ("c", "01-12T12:00:00", "won"),
    ]
    data_dir = write_tables(
        tmp_path, raw_crm_customers=make_customer_versions(*changes)
    )
    assert rows(customer_analytics.lifecycle_stage_transitions(spark, data_dir)) == [
        ("lead", "won", 4, 3, 4.0, 2.0),
        ("won", "lead", 1, 1, 1.0, 1.0),
    ]


def test_purchase_joins_customer_version_as_of_end_of_day(spark, tmp_path):
    order_specs = [
        ("a", "01-09", 1),
        ("A", "01-10", 2),
        ("a", "01-19", 4),
        ("a", "01-20", 8),
        ("stranger", "01-20", 16),
    ]
    customers = make_customer_versions(
        ("a", "01-10T23:59:59", "lead"), ("a", "01-20T00:00:00", "won")
    )
    data_dir = write_tables(
        tmp_path, raw_ecom_orders=orders(*order_specs), raw_crm_customers=customers
    )
    assert rows(
        customer_analytics.revenue_by_segment_at_order_time(spark, data_dir).drop(
            "segment"
        )
    ) == [
        (JANUARY, None, 2, 17, 1),
        (JANUARY, "lead", 2, 6, 1),
        (JANUARY, "won", 1, 8, 1),
    ]


def test_acquisition_cost_includes_months_missing_spend_or_orders(spark, tmp_path):
    ads = [
        {"date": day, "campaign_id": "c", "adset_id": "s", "spend": 30}
        for day in ("2024-02-29", "2024-03-01")
    ]
    order_specs = [
        ("a", "01-31", 10),
        ("A", "02-01", 20),
        ("b", "02-02", 20),
        ("c", "02-03", 0),
        (None, "02-04", 5),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_ecom_orders=orders(*order_specs),
        raw_fb_ads=make_raw_rows("raw_fb_ads", *ads, *ads),
    )
    assert rows(campaign_analytics.monthly_acquisition_cost(spark, data_dir)) == [
        (JANUARY, 0, 10, 1, 0.0, 0.0),
        (FEBRUARY, 30, 45, 2, 15.0, 1.5),
        (MARCH, 30, 0, 0, 0.0, 0.0),
    ]


def test_orphan_check_counts_by_foreign_key_and_ignores_nulls(spark, tmp_path):
    references = [(1, 0), (2, 77), (2, 77), (3, 77), (4, None)]
    line_items = [
        {"order_item_id": item_id, "order_id": order_id}
        for item_id, order_id in references
    ]
    responses = [{"customer_id": customer_id} for customer_id in ("a", "A", "A", None)]
    data_dir = write_tables(
        tmp_path,
        raw_crm_customers=make_customer_versions(("a", "01-01", None)),
        raw_ecom_orders=orders(
            *((email, "01-01", 1) for email in ("A", " A", "", None))
        ),
        raw_ecom_order_items=make_raw_rows("raw_ecom_order_items", *line_items),
        raw_crm_campaign_responses=make_raw_rows(
            "raw_crm_campaign_responses", *responses
        ),
    )
    assert rows(quality.orphan_reference_check(spark, data_dir)) == [
        ("item_order", "77", 2),
        ("order_customer", "", 1),
        ("order_customer", " a", 1),
        ("response_customer", "A", 2),
    ]


def test_order_reconciliation_reports_each_status(spark, tmp_path):
    headers = [
        {"total_amount": 21, "discount_amount": 2, "shipping_amount": 3},
        {"total_amount": 10.01},
    ]
    headers += [{"total_amount": 10}, {}, {"total_amount": 0}]
    line_items = [
        {
            "order_item_id": item_id,
            "order_id": order_id,
            "product_id": "p",
            "quantity": quantity,
            "unit_price": 10,
        }
        for item_id, (order_id, quantity) in enumerate(
            [(0, 1), (0, 1), (1, 1), (2, 1), (2, None), (3, 1)]
        )
    ]
    data_dir = write_tables(
        tmp_path,
        raw_ecom_orders=make_raw_rows(
            "raw_ecom_orders",
            *(header | {"order_id": n} for n, header in enumerate(headers)),
            {},
        ),
        raw_ecom_order_items=make_raw_rows("raw_ecom_order_items", *line_items),
    )
    assert rows(
        quality.order_total_reconciliation(spark, data_dir).drop("total_amount")
    ) == [
        ("0", 2, 1, 20, 0, "match"),
        ("1", 1, 1, 10, Decimal("0.01"), "mismatch"),
        ("2", 2, 1, 10, 0, "incomplete"),
        ("3", 1, 1, 10, None, "incomplete"),
        ("4", 0, 0, None, None, "no_items"),
    ]


def test_basket_analysis_deduplicates_products_and_excludes_null_keys(spark, tmp_path):
    small_baskets = [
        (order_id, product_id)
        for order_id in (0, 1, None, 9)
        for product_id in ("a", "a", "b", None)
    ]
    large_basket = [(2, product_id) for product_id in ("a", "b", *map(str, range(200)))]
    line_items = [
        {"order_item_id": item_id, "order_id": order_id, "product_id": product_id}
        for item_id, (order_id, product_id) in enumerate(
            [*small_baskets, *large_basket, (3, "a"), (4, None)]
        )
    ]
    # The malformed payloads are synthetic.
    raw_items = make_raw_rows("raw_ecom_order_items", *line_items, None, "", "{") * 2
    data_dir = write_tables(
        tmp_path,
        raw_ecom_orders=orders(*[(None, "01-05", 10)] * 6),
        raw_ecom_order_items=raw_items,
    )
    assert rows(customer_analytics.products_bought_together(spark, data_dir)) == [
        ("a", "b", 3, 4, 3, 1.0)
    ]
