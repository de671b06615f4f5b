"""Propagate CRM deletes to the raw tables, which otherwise retain every version indefinitely."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.feeds import LOAD_ORDER
from martloom.folders import ScratchTable, materialize_as_table
from martloom.functions.payloads import (
    read_payload,
    extract_json_value,
    with_parsed_json,
)
from martloom.functions.text import normalize_email
from martloom.models.staging import typed_rows
from martloom.operators.joins import lookup_join
from martloom.operators.latest import latest_per_key

# Raw tables containing PII, mapped to the payload field that identifies the person.
PERSON_FIELDS = {
    "raw_crm_customers": "customer_id",
    "raw_crm_campaign_responses": "customer_id",
    "raw_ecom_orders": "customer_email",
}
_EMAIL_FIELD_PATTERN = r'("customer_email"\s*:\s*)"(?:[^"\\]++|\\.)*+"'


def mark_erased(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a ``person_ref`` identifier and an ``erased`` flag to each table containing PII.

    A customer is erased if their last loaded row is a delete. All of their past and current emails are erased too,
    except those currently used by a non-deleted customer. Email matching ignores case and surrounding spaces.
    """
    versions = typed_rows(
        raw_tables["raw_crm_customers"], "raw_crm_customers", ["customer_id", "email"]
    )
    with ScratchTable(
        versions.dropna(subset="customer_id").withColumn(
            "email", _normalize_email("email")
        )
    ) as versions:
        latest = latest_per_key(versions, ["customer_id"], LOAD_ORDER)
        erased_ids = materialize_as_table(
            latest.filter("deleted").select("customer_id")
        )
        candidate_emails = (
            lookup_join(versions, erased_ids, ["customer_id"], "left_semi")
            .select("email")
            .distinct()
        )
        erased_emails = materialize_as_table(
            candidate_emails.subtract(
                latest.filter("NOT deleted").select("email").distinct()
            )
        )

    def mark_table(raw: DataFrame, field: str) -> DataFrame:
        erased_keys, join_key = (
            (erased_ids, F.col(field))
            if field == "customer_id"
            else (erased_emails, _normalize_email(field))
        )
        parsed = read_payload(raw, {field: "string"}, keep=raw.columns).withColumn(
            "person", join_key
        )
        joined = lookup_join(
            parsed,
            erased_keys.toDF("person").withColumn("erased", F.lit(True)),
            ["person"],
        )
        return joined.select(
            *raw.columns,
            F.col(field).alias("person_ref"),
            F.isnotnull("erased").alias("erased")
        )

    return {
        name: mark_table(raw_tables[name], field)
        for name, field in PERSON_FIELDS.items()
    }


def apply_erasure(marked: DataFrame, raw_table: str) -> DataFrame:
    """Drop erased rows, except orders, which are retained for accounting with a null email and a ``masked`` flag."""
    if raw_table != "raw_ecom_orders":
        return marked.filter("NOT erased").withColumnRenamed("erased", "masked")
    is_erased = F.col("erased")
    parsed = with_parsed_json(
        marked.withColumn("document", F.when(is_erased, F.col("record_value"))),
        "document",
        "document",
    )
    fields = extract_json_value("document", "", "map<string, variant>")
    rebuilt_json = F.to_json(
        F.transform_values(
            fields, lambda name, value: F.when(name != "customer_email", value)
        )
    )
    # JSON with duplicate keys cannot be rebuilt, so fall back to a regex to mask the email.
    masked_json = F.coalesce(
        rebuilt_json, F.regexp_replace("record_value", _EMAIL_FIELD_PATTERN, "$1null")
    )
    updates = {
        "record_value": F.when(is_erased, masked_json).otherwise(F.col("record_value"))
    }
    updates["person_ref"] = F.when(~is_erased, F.col("person_ref"))
    return (
        parsed.withColumns(updates)
        .drop("document")
        .withColumnRenamed("erased", "masked")
    )


def _normalize_email(email_column: str) -> Column:
    return normalize_email(F.trim(email_column))
