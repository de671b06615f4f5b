"""Tests for erasing deleted customers from the raw tables. The email addresses are synthetic."""

import json

from martloom.plans.landing import customer_erasure
from tests.support import make_raw_rows, rows, write_tables


def test_erasure_removes_deleted_customers_and_preserves_others(spark, tmp_path):
    customers = [
        {"customer_id": "gone", "email": "Old@x.example"},
        {"customer_id": "gone", "email": "shared@x.example"},
        {"customer_id": "gone", "email": " "},
        {"customer_id": "gone", "__deleted": "true"},
        {"customer_id": "back", "email": "old@x.example", "__deleted": "true"},
        {"customer_id": "back", "email": "SHARED@x.example"},
        {"email": "nobody@x.example", "__deleted": "true"},
    ]
    order = {
        "order_id": 2**70,
        "customer_email": " OLD@x.example ",
        "total_amount": 10.5,
        "extra": {"a": [None]},
    }
    unaffected_payloads = [
        {"customer_email": email}
        for email in ("shared@x.example", "nobody@x.example", "")
    ] + [None, "[1"]
    duplicate_key_json = '{"a": 1, "a": 2, "customer_email": "old@x.example"}'
    data_dir = write_tables(
        tmp_path / "in",
        raw_crm_customers=make_raw_rows("raw_crm_customers", *customers),
        raw_crm_campaign_responses=make_raw_rows(
            "raw_crm_campaign_responses", {"customer_id": "gone"}, {}
        )
        * 2,
        raw_ecom_orders=(
            orders := make_raw_rows(
                "raw_ecom_orders", order, duplicate_key_json, *unaffected_payloads
            )
        ),
    )
    result_df = customer_erasure(spark, data_dir, output_dir=str(tmp_path))
    assert rows(
        result_df.filter("raw_table <> 'raw_ecom_orders'"),
        "kafka_offset",
        "person_ref",
        "masked",
    ) == [
        *[(1, None, False)] * 2,
        *[(offset, "back", False) for offset in (4, 5)],
        (6, None, False),
    ]
    masked_rows = rows(
        result_df.filter("masked AND person_ref IS NULL"),
        "kafka_offset",
        "record_value",
    )
    assert [json.loads(value) for _, value in masked_rows] == [
        payload | {"customer_email": None} for payload in (order, {"a": 2})
    ]
    assert rows(
        result_df.filter("raw_table = 'raw_ecom_orders' AND NOT masked"),
        "kafka_offset",
        "record_value",
    ) == [(row["kafka_offset"], row["record_value"]) for row in orders[2:]]
    assert rows(customer_erasure(spark, f"{tmp_path}/erased").drop("masked")) == rows(
        result_df.drop("masked")
    )
