"""Small synthetic input tables with frequent ties, duplicates, nulls and malformed values.

Every field is sampled from a small set of values, so rows collide on every key and sort order that a job uses.
"""

import json
import random
from datetime import date, datetime, timedelta

from martloom.feeds import MODELLED_TABLES, TOPIC_BY_RAW_TABLE

ROWS_PER_TABLE = 400

_DAYS = [
    date(2024, 12, 20) - timedelta(days_ago)
    for days_ago in (-1, 0, 1, 2, 3, 4, 6, 7, 14, 19, 20, 30, 31, 90, 120, 240)
]
_LOAD_TIMES = [datetime(2024, month, 1) for month in (1, 3, 4, 5, 7, 8, 9, 10)] + [
    datetime(2024, 12, 19, 12)
]
_EVENT_TIMES = [
    datetime(2025, 1, 5, 22) + timedelta(minutes=offset)
    for offset in (0, 30, 60, 61, 121, 200, 560, 921)
]

DATES = [*map(str, _DAYS), "20241218", 20075, "2024-02-30", ""]
TIMESTAMPS = [
    f"{day}T{time}" for day in _DAYS for time in ("00:00:00Z", "23:59:59.999999")
] + [1734566400000000, "n/a"]
AMOUNTS = [0, 0.005, -12.5, 1, 2.675, "249.99", 250, 1000.0, "12,50", ""]
COUNTS = [0, 0, 1, 2, 3, "8", 400, -1, "n/a"]
RATIOS = [0, 0.1, 0.25, "0.5", 1, "n/a"]
LABELS = ["a", "A", "é", " a", ""]
EMAILS = ["", " p1@shop.example", "P1@shop.example", "Ö@shop.example", "ö@shop.example"]
EMAILS += [f"p{number}@shop.example" for number in range(12)]
CUSTOMER_IDS = [f"c{number}" for number in range(30)] + ["c0"] * 15
ORDER_IDS = [*range(150), "7"]

_COMMON_AD_FIELD_VALUES = {
    "date": DATES,
    "campaign_id": ["1", 1, "2"],
    "campaign_name": LABELS,
    "extracted_at": TIMESTAMPS[:8],
}
_COMMON_AD_FIELD_VALUES |= {"impressions": COUNTS, "clicks": COUNTS}
FIELD_VALUES_BY_TABLE = {
    "raw_crm_customers": {
        "customer_id": CUSTOMER_IDS,
        "email": EMAILS,
        "created_at": TIMESTAMPS,
        "updated_at": TIMESTAMPS,
    }
    | dict.fromkeys(
        ["first_name", "last_name", "company", "segment", "lifecycle_stage"], LABELS
    ),
    "raw_crm_campaign_responses": {
        "customer_id": [*CUSTOMER_IDS, "x"],
        "campaign_id": LABELS,
        "responded_at": TIMESTAMPS,
    },
    "raw_ecom_orders": {
        "order_id": ORDER_IDS,
        "customer_email": EMAILS,
        "order_date": DATES,
    }
    | {
        "status": ["completed"] * 6 + ["Completed", "refunded"],
        "payment_method": LABELS,
        "channel": LABELS,
    }
    | dict.fromkeys(["total_amount", "discount_amount", "shipping_amount"], AMOUNTS),
    "raw_ecom_order_items": {
        "order_item_id": range(600),
        "order_id": [*range(50), 999],
        "product_id": LABELS,
    }
    | {"quantity": COUNTS, "unit_price": AMOUNTS, "discount": RATIOS},
    "raw_ecom_page_views": {
        "visitor_id": CUSTOMER_IDS,
        "viewed_at": list(map(str, _EVENT_TIMES)),
    },
    "raw_ga_sessions": {
        "date": DATES,
        "source": ["facebook", "(direct)"],
        "medium": ["cpc", ""],
        "campaign": LABELS,
    }
    | dict.fromkeys(
        ["sessions", "users", "new_users", "pageviews", "goal_completions"], COUNTS
    )
    | {
        "bounce_rate": RATIOS,
        "avg_session_duration": RATIOS,
        "extracted_at": TIMESTAMPS[:4],
    },
    "raw_google_ads": _COMMON_AD_FIELD_VALUES
    | {
        "ad_group_id": ["g", "h"],
        "ad_group_name": ["G"],
        "cost_micros": [0, 4999, 5000, "2675000", 10**9, 10**18],
    }
    | {"conversions": RATIOS, "conversion_value": AMOUNTS},
    "raw_fb_ads": _COMMON_AD_FIELD_VALUES
    | {
        "adset_id": ["g", "h"],
        "adset_name": ["G", "H"],
        "spend": AMOUNTS,
        "actions": COUNTS,
    }
    | {"action_values": AMOUNTS, "reach": COUNTS, "frequency": RATIOS},
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the seven raw tables and ``topic_messages``."""
    rng = random.Random(seed)

    def generate_payload(table: str) -> str | None:
        choices = FIELD_VALUES_BY_TABLE[table] | {"__deleted": ["true"] + ["false"] * 6}
        fields = {
            name: rng.choice(values) if rng.random() > 0.04 else None
            for name, values in choices.items()
        }
        text = json.dumps(
            {name: value for name, value in fields.items() if rng.random() > 0.04}
        )
        return (
            text
            if rng.random() > 0.05
            else rng.choice([None, "", "[]", "7", "{}", text[:-1]])
        )

    def generate_message_ids(table: str) -> list[dict]:
        numbers = rng.sample(range(2 * ROWS_PER_TABLE), ROWS_PER_TABLE)
        topic = TOPIC_BY_RAW_TABLE[table]
        return [
            {
                "kafka_topic": topic,
                "kafka_partition": n % 3,
                "kafka_offset": 2**31 - 99 + n // 3,
            }
            for n in numbers
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 30
        return rng.sample(rows, len(rows))

    def generate_raw_rows(table: str) -> list[dict]:
        rows = [
            message_id | {"record_key": "", "record_value": generate_payload(table)}
            for message_id in generate_message_ids(table)
        ]
        return add_duplicates(
            [row | {"loaded_at": rng.choice(_LOAD_TIMES)} for row in rows + rows[:40]]
        )

    def generate_message(table: str, message_id: dict) -> dict:
        metadata = {
            "message_key": rng.choice([*LABELS, None]),
            "message_time": rng.choice(_EVENT_TIMES),
        }
        return message_id | metadata | {"message_value": generate_payload(table)}

    messages = [
        generate_message(table, message_id)
        for table in FIELD_VALUES_BY_TABLE
        for message_id in generate_message_ids(table)
    ]
    return {table: generate_raw_rows(table) for table in MODELLED_TABLES} | {
        "topic_messages": add_duplicates(messages)
    }
