"""Audits of raw payloads before staging: schema conformance, cast failures and field profiling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.feeds import get_payload_fields
from martloom.folders import materialize
from martloom.functions.avro_binary import AvroField
from martloom.functions.casts import safe_cast_sql
from martloom.functions.labels import first_matching_label
from martloom.functions.payloads import (
    extract_json_value,
    with_parsed_json,
    with_json_struct,
)
from martloom.operators.joins import union_with_label
from martloom.sources.record_schemas import RecordSchema

CONFORMANCE_COLUMNS = (
    "field_name string, ok_rows bigint, missing_rows bigint, wrong_type_rows bigint"
)

_CONFORMANCE_STATUSES = ("ok", "missing", "wrong_type")
# Non-numeric JSON types, mapped to the prefix of their variant type name.
_JSON_KINDS = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "object": "OBJECT",
    "array": "ARRAY",
}
_ROW_ID = ("kafka_partition", "kafka_offset", "loaded_at")


def schema_conformance(raw: DataFrame, schema: RecordSchema) -> DataFrame:
    """For each schema field, count the payloads in which it is valid, missing or of the wrong type."""
    payloads = with_json_struct(
        raw,
        "record_value",
        "payload",
        {field.name: "variant" for field in schema.fields},
    )
    statuses = payloads.selectExpr(
        *(
            f"{_conformance_status_sql(field)} AS `{field.name}`"
            for field in schema.fields
        )
    )
    counts = [
        F.struct(
            F.lit(field.name).alias("field_name"),
            *(
                F.expr(f"count_if(`{field.name}` = '{status}') AS {status}_rows")
                for status in _CONFORMANCE_STATUSES
            ),
        )
        for field in schema.fields
    ]
    return statuses.agg(F.array(*counts).alias("fields")).select(F.inline("fields"))


def _conformance_status_sql(field: AvroField) -> str:
    value = f"payload.`{field.name}`"
    variant_type = f"coalesce(schema_of_variant({value}), 'VOID')"
    type_matches = {
        "string": f"{variant_type} = 'STRING'",
        "int": f"{variant_type} = 'BIGINT' AND try_cast({value} AS int) IS NOT NULL",
        "long": f"{variant_type} = 'BIGINT'",
        "double": f"{variant_type} IN ('BIGINT', 'DOUBLE') OR startswith({variant_type}, 'DECIMAL')",
    }[field.kind]
    null_status = "missing" if field.null_branch is None else "ok"
    return f"CASE WHEN {variant_type} = 'VOID' THEN '{null_status}' WHEN {type_matches} THEN 'ok' ELSE 'wrong_type' END"


def find_cast_failures(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null values that cannot be cast to their field's type and so become null in staging."""
    return union_with_label(
        {name: _find_table_cast_failures(df, name) for name, df in raw_tables.items()},
        "raw_table",
    ).distinct()


def _find_table_cast_failures(raw: DataFrame, raw_table: str) -> DataFrame:
    typed_fields = {
        name: sql_type
        for name, sql_type in get_payload_fields(raw_table).items()
        if sql_type != "string"
    }
    stack_args = ", ".join(
        f"'{name}', IF(({safe_cast_sql(f'payload.{name}', sql_type)}) IS NULL, CAST(payload.{name} AS string), NULL)"
        for name, sql_type in typed_fields.items()
    )
    payloads = with_json_struct(
        raw, "record_value", "payload", dict.fromkeys(typed_fields, "variant")
    )
    unpivoted = payloads.selectExpr(
        *_ROW_ID, f"stack({len(typed_fields)}, {stack_args}) AS (field_name, raw_text)"
    )
    return unpivoted.filter(F.col("raw_text").isNotNull())


def profile_payload_fields(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's top-level payload fields: JSON type, frequency, and first and last load time."""
    payloads = with_parsed_json(
        union_with_label(raw_tables, "raw_table"), "record_value", "payload"
    )
    objects = payloads.withColumn(
        "fields", extract_json_value("payload", "", "map<string, variant>")
    )
    # Append a null sentinel entry to each object so that objects are counted in the same pass.
    entries = F.array_append(
        F.map_entries("fields"), F.lit(None).cast("struct<key: string, value: variant>")
    )
    fields = objects.select(
        "raw_table", "loaded_at", F.inline(entries).alias("field_name", "value")
    )
    variant_type = F.schema_of_variant("value")
    json_type = first_matching_label(
        [
            (name, variant_type.startswith(prefix))
            for name, prefix in _JSON_KINDS.items()
        ],
        "number",
    )
    field_stats = materialize(
        fields.groupBy("raw_table", "field_name", json_type.alias("json_kind")).agg(
            F.count("*").alias("row_count"),
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
        )
    )
    object_counts = (
        field_stats.filter(F.col("field_name").isNull())
        .groupBy("raw_table")
        .agg(F.sum("row_count").alias("objects"))
    )
    return (
        field_stats.filter(F.col("field_name").isNotNull())
        .join(F.broadcast(object_counts), "raw_table")
        .select(
            *field_stats.columns,
            (F.col("row_count") / F.col("objects")).alias("row_share"),
        )
    )
