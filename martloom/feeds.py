"""Source feed definitions for the warehouse: topics, raw tables and payload fields."""

# CDC topics of the two source databases, mapped to their raw tables.
CHANGE_TOPICS = {
    "crm.public.customers": "raw_crm_customers",
    "crm.public.contacts": "raw_crm_contacts",
    "crm.public.campaigns": "raw_crm_campaigns",
    "crm.public.campaign_responses": "raw_crm_campaign_responses",
    "ecommerce.ecommerce_source.orders": "raw_ecom_orders",
    "ecommerce.ecommerce_source.order_items": "raw_ecom_order_items",
    "ecommerce.ecommerce_source.products": "raw_ecom_products",
    "ecommerce.ecommerce_source.page_views": "raw_ecom_page_views",
}
# Topics of the three marketing APIs, mapped to their raw tables.
METRIC_TOPICS = {
    "marketing.ga_sessions": "raw_ga_sessions",
    "marketing.google_ads": "raw_google_ads",
    "marketing.fb_ads": "raw_fb_ads",
}
RAW_TABLE_BY_TOPIC = CHANGE_TOPICS | METRIC_TOPICS
TOPIC_BY_RAW_TABLE = {table: topic for topic, table in RAW_TABLE_BY_TOPIC.items()}

# The source primary key for each CDC table.
PRIMARY_KEYS = {
    "raw_crm_customers": "customer_id",
    "raw_crm_contacts": "contact_id",
    "raw_crm_campaigns": "campaign_id",
    "raw_crm_campaign_responses": "response_id",
    "raw_ecom_orders": "order_id",
    "raw_ecom_order_items": "order_item_id",
    "raw_ecom_products": "product_id",
    "raw_ecom_page_views": "page_view_id",
}

MESSAGE_SCHEMA = (
    "kafka_topic string, kafka_partition int, kafka_offset bigint, "
    "message_key string, message_value string, message_time timestamp_ntz"
)
RAW_SCHEMA = (
    "record_key string, record_value string, "
    "kafka_topic string, kafka_partition int, kafka_offset bigint, loaded_at timestamp_ntz"
)

# Unique key of a message, stable across redeliveries.
MESSAGE_ID = ("kafka_topic", "kafka_partition", "kafka_offset")
# Sort keys for raw rows and messages; greater values are newer.
LOAD_ORDER = ("loaded_at", "kafka_offset", "kafka_partition")
MESSAGE_ORDER = ("message_time", "kafka_offset", "kafka_partition")

# The payload field set to the string 'true' for delete events.
DELETE_FLAG = "__deleted"

# The payload fields that the models read from each raw table, with their SQL types.
PAYLOAD_FIELDS = {
    "raw_crm_customers": {
        "customer_id": "string",
        "email": "string",
        "first_name": "string",
        "last_name": "string",
        "company": "string",
        "industry": "string",
        "segment": "string",
        "lifecycle_stage": "string",
        "lead_source": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    "raw_crm_campaign_responses": {
        "customer_id": "string",
        "campaign_id": "string",
        "responded_at": "timestamp_ntz",
    },
    "raw_ecom_orders": {
        "order_id": "string",
        "customer_email": "string",
        "order_date": "date",
        "status": "string",
        "total_amount": "decimal(12,2)",
        "discount_amount": "decimal(12,2)",
        "shipping_amount": "decimal(12,2)",
        "payment_method": "string",
        "channel": "string",
    },
    "raw_ecom_order_items": {
        "order_item_id": "string",
        "order_id": "string",
        "product_id": "string",
        "quantity": "int",
        "unit_price": "decimal(12,2)",
        "discount": "decimal(6,4)",
    },
    "raw_ga_sessions": {
        "date": "date",
        "source": "string",
        "medium": "string",
        "campaign": "string",
        "sessions": "bigint",
        "users": "bigint",
        "new_users": "bigint",
        "pageviews": "bigint",
        "bounce_rate": "double",
        "avg_session_duration": "double",
        "goal_completions": "bigint",
        "extracted_at": "timestamp_ntz",
    },
    "raw_google_ads": {
        "date": "date",
        "campaign_id": "string",
        "campaign_name": "string",
        "ad_group_id": "string",
        "ad_group_name": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "cost_micros": "bigint",
        "conversions": "double",
        "conversion_value": "double",
        "extracted_at": "timestamp_ntz",
    },
    "raw_fb_ads": {
        "date": "date",
        "campaign_id": "string",
        "campaign_name": "string",
        "adset_id": "string",
        "adset_name": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "spend": "decimal(12,2)",
        "actions": "bigint",
        "action_values": "double",
        "reach": "bigint",
        "frequency": "double",
        "extracted_at": "timestamp_ntz",
    },
}
PAGE_VIEW_FIELDS = {"visitor_id": "string", "viewed_at": "timestamp_ntz"}

# The full source schema for each CDC table.
SOURCE_FIELDS = {
    "raw_crm_customers": PAYLOAD_FIELDS["raw_crm_customers"],
    "raw_crm_contacts": {
        "contact_id": "string",
        "customer_id": "string",
        "role": "string",
        "opted_in": "boolean",
    },
    "raw_crm_campaigns": {
        "campaign_id": "string",
        "name": "string",
        "status": "string",
        "budget": "decimal(12,2)",
    },
    "raw_crm_campaign_responses": {
        "response_id": "string",
        "response_type": "string",
        **PAYLOAD_FIELDS["raw_crm_campaign_responses"],
    },
    "raw_ecom_orders": PAYLOAD_FIELDS["raw_ecom_orders"] | {"gift_wrap": "boolean"},
    "raw_ecom_order_items": PAYLOAD_FIELDS["raw_ecom_order_items"],
    "raw_ecom_products": {
        "product_id": "string",
        "name": "string",
        "price": "decimal(12,2)",
        "stock": "int",
    },
    "raw_ecom_page_views": {"page_view_id": "string", "path": "string"}
    | PAGE_VIEW_FIELDS,
}

MODELLED_TABLES = tuple(PAYLOAD_FIELDS)
MODELLED_CHANGE_TABLES = tuple(
    table for table in MODELLED_TABLES if table in CHANGE_TOPICS.values()
)
AD_TABLES = ("raw_google_ads", "raw_fb_ads")


def get_payload_fields(raw_table: str, *names: str) -> dict[str, str]:
    """Return the named payload fields of a raw table with their SQL types, or all fields if no names are given."""
    fields = PAYLOAD_FIELDS[raw_table]
    return {name: fields[name] for name in names or fields}


def get_typed_schema(raw_table: str) -> str:
    """Return the DDL schema of a raw table after its payloads are parsed."""
    fields = ", ".join(
        f"`{name}` {sql_type}" for name, sql_type in PAYLOAD_FIELDS[raw_table].items()
    )
    return f"{fields}, deleted boolean, loaded_at timestamp_ntz, kafka_offset bigint, kafka_partition int"
