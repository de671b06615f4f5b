"""Tests for the product and campaign dimensions and the checkout funnel, using hand-computed results."""

from datetime import date

from martloom.plans import shop
from tests.support import message, make_raw_rows, rows, write_tables


def make_order(
    order_id: int,
    email: str | None,
    order_date: str,
    amount: int,
    status: str = "completed",
) -> dict:
    return {
        "order_id": order_id,
        "customer_email": email,
        "order_date": order_date,
        "total_amount": amount,
        "status": status,
    }


def test_dim_products_uses_entire_latest_record_and_counts_returns(spark, tmp_path):
    table = "raw_ecom_products"
    messages = [
        message(table, 9, {"product_id": "p", "name": "Old", "stock": 4}, "2025-01-01"),
        message(
            table, 1, {"product_id": "p", "name": "New", "price": "2"}, "2025-01-02"
        ),
        message(table, 2, {"product_id": "q", "__deleted": "true"}),
        message(table, 3, {"name": "No id"}),
    ]
    orders = [
        make_order(1, "A", "2024-01-01", 0),
        make_order(2, "a", "2024-02-01", 0),
        make_order(3, None, "2024-03-01", 0),
    ]
    sales = [
        (1, "p", 3),
        (1, "p", 1),
        (2, "p", -1),
        (3, "r", None),
        (4, "p", 50),
        (1, None, 1),
    ]
    order_items = [
        {
            "order_item_id": item_id,
            "order_id": order_id,
            "product_id": product_id,
            "quantity": quantity,
            "unit_price": 2,
        }
        for item_id, (order_id, product_id, quantity) in enumerate(sales)
    ]
    data_dir = write_tables(
        tmp_path,
        topic_messages=messages * 2,
        raw_ecom_orders=make_raw_rows(
            "raw_ecom_orders", *orders, make_order(4, "b", "2024-04-01", 0, "refunded")
        ),
        raw_ecom_order_items=make_raw_rows("raw_ecom_order_items", *order_items),
    )
    assert rows(shop.dim_products(spark, data_dir)) == [
        ("p", "listed", "New", 2, None, 2, 1, 3, 6, date(2024, 2, 1)),
        ("q", "deleted", None, None, None, 0, 0, 0, 0, None),
        ("r", "unknown", None, None, None, 1, 0, 0, 0, date(2024, 3, 1)),
    ]


def test_dim_crm_campaigns_uses_last_touch_attribution(spark, tmp_path):
    responses = [
        ("c", "early", "2024-01-01"),
        *[("c", "late", "2024-01-02")] * 2,
        ("c", "late", "2024-01-03"),
    ]
    responses += [("stranger", "late", "2024-01-02"), (None, "late", "2024-01-02")]
    payloads = [
        dict(zip(("customer_id", "campaign_id", "responded_at"), row))
        for row in responses
    ]
    data_dir = write_tables(
        tmp_path,
        topic_messages=[
            message(
                "raw_crm_campaigns",
                0,
                {"campaign_id": "late", "name": "Sale", "status": "on", "budget": 40},
            ),
            message(
                "raw_crm_campaigns",
                1,
                {"campaign_id": "idle", "budget": 0, "__deleted": "true"},
            ),
        ],
        raw_crm_customers=make_raw_rows(
            "raw_crm_customers", {"customer_id": "c", "email": "a"}
        ),
        raw_crm_campaign_responses=make_raw_rows(
            "raw_crm_campaign_responses", *payloads
        ),
        raw_ecom_orders=make_raw_rows(
            "raw_ecom_orders", make_order(1, "A", "2024-01-05", 50)
        ),
    )
    assert rows(shop.dim_crm_campaigns(spark, data_dir)) == [
        ("early", None, None, None, False, 1, 1, 0, 0, None),
        ("idle", None, None, 0, True, 0, 0, 0, 0, None),
        ("late", "Sale", "on", 40, False, 3, 2, 1, 50, 25.0),
    ]


def test_funnel_counts_steps_only_in_order_and_within_one_session(spark, tmp_path):
    views_by_visitor = {
        "overnight": [
            ("01T23:40", "/p/1"),
            ("02T00:10", None),
            ("02T00:40", "/cart"),
            ("02T00:41", "/checkout"),
        ],
        "backward": [
            ("01T10:00", "/cart"),
            ("01T10:01", "/p/1"),
            ("01T10:02", "/checkout"),
            ("01T10:03", "/cart"),
        ],
        "tied": [("01T10:00", "/p/1"), ("01T10:00", "/cart"), ("01T10:01", "/Cart")],
        "paused": [("02T10:00", "/p/1"), ("02T10:31", "/cart")],
    }
    page_views = [
        {"visitor_id": visitor_id, "viewed_at": f"2025-01-{time}:00", "path": path}
        for visitor_id, visitor_views in views_by_visitor.items()
        for time, path in visitor_views
    ]
    messages = [
        message("raw_ecom_page_views", offset, view)
        for offset, view in enumerate(page_views)
    ]
    assert rows(
        shop.checkout_funnel(spark, write_tables(tmp_path, topic_messages=messages * 2))
    ) == [
        (date(2025, 1, 1), 3, 3, 2, 1, 3660.0),
        (date(2025, 1, 2), 2, 1, 0, 0, None),
    ]
