"""Framed binary messages: a zero byte, a four-byte big-endian schema id, then one Avro record."""

from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from martloom.feeds import MESSAGE_ID
from martloom.functions import avro_binary
from martloom.functions.labels import first_matching_label
from martloom.sources.record_schemas import RecordSchema, SchemaCatalog

# The codec travels with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_binary)

_MAGIC_BYTE = b"\x00"
_HEADER_BYTES = 5
# The SQL type that a kind of field is decoded to, where that has another name.
_SQL_TYPES = {"int": "bigint", "long": "bigint", "timestamp-micros": "timestamp_ntz"}
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}

# The fields of all three metric records, side by side.
METRIC_COLUMNS = (
    "date string, source string, medium string, campaign string, sessions bigint, users bigint, "
    "new_users bigint, pageviews bigint, bounce_rate double, avg_session_duration double, "
    "goal_completions bigint, campaign_id string, campaign_name string, ad_group_id string, "
    "ad_group_name string, adset_id string, adset_name string, impressions bigint, clicks bigint, "
    "cost_micros bigint, conversions double, conversion_value double, spend double, actions bigint, "
    "action_values double, reach bigint, frequency double, extracted_at string"
)


def encode_framed_record(records: DataFrame, schema: RecordSchema) -> Column:
    """The message value of each row of ``records``, whose columns match the schema's fields by name."""
    fields = schema.fields
    lacking = [field for field in fields if field.name not in records.columns]
    if required := [field.name for field in lacking if field.null_branch is None]:
        raise ValueError(
            f"Schema {schema.schema_id} requires fields that the records lack: {required}"
        )

    @F.arrow_udf("binary")
    def encode(*columns: pa.Array) -> pa.Array:
        return avro_binary.encode(
            {field.name: column for field, column in zip(fields, columns)}, fields
        )

    body = encode(
        *(
            F.lit(None).cast("string") if field in lacking else F.col(field.name)
            for field in fields
        )
    )
    return F.concat(F.lit(_MAGIC_BYTE + schema.schema_id.to_bytes(4, "big")), body)


def frame_schema_id(value: str) -> Column:
    """The schema id of a message value; null unless it starts with a whole header."""
    has_header = (F.length(value) >= _HEADER_BYTES) & (
        F.substring(value, 1, 1) == F.lit(_MAGIC_BYTE)
    )
    return F.when(
        has_header, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    )


def frame_body(value: str) -> Column:
    return F.substr(value, F.lit(_HEADER_BYTES + 1))


def with_decoded_record(
    messages: DataFrame, catalog: SchemaCatalog, columns: str = METRIC_COLUMNS
) -> DataFrame:
    """Add each message's ``status``, its ``schema_id`` and, as a struct of ``columns``, its ``record``.

    A message is read under the schema that it names, and fields match by name, so old and new versions
    can share a topic. A message that cannot be read gets a null record and affects no other.
    """
    record_type = StructType.fromDDL(columns)
    wanted = to_arrow_type(record_type)
    schemas = {schema.schema_id: schema.fields for schema in catalog.schemas}

    @F.arrow_udf(record_type)
    def decode(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        return avro_binary.decode_by_schema_id(schema_ids, bodies, schemas, wanted)

    status = first_matching_label(
        [
            ("tombstone", F.col("message_value").isNull()),
            ("bad_frame", F.col("schema_id").isNull()),
            ("unsupported_schema", F.col("schema_id").isin(catalog.unsupported)),
            ("unknown_schema", ~F.col("schema_id").isin(list(schemas))),
            ("bad_body", F.col("record").isNull()),
        ],
        "ok",
    )
    return (
        messages.withColumn("schema_id", frame_schema_id("message_value"))
        .withColumn("record", decode("schema_id", frame_body("message_value")))
        .withColumn("status", status)
    )


def decode_messages(messages: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """One typed row per distinct metric message."""
    decoded = with_decoded_record(messages.dropDuplicates(list(MESSAGE_ID)), catalog)
    return decoded.select(*MESSAGE_ID, "status", "schema_id", "record.*")


def as_json_messages(messages: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """A batch or stream of framed messages in the form that the landing sink takes.

    A record becomes JSON with every non-null field of its schema. An unreadable value becomes its status and
    its bytes in hexadecimal. That is not JSON, so the sink keeps it as a dead letter.
    """
    types = defaultdict(set)
    for field in (field for schema in catalog.schemas for field in schema.fields):
        types[field.name].add(_SQL_TYPES.get(field.kind, field.kind))
    columns = ", ".join(
        f"`{name}` {_widest_type(sql_types)}" for name, sql_types in types.items()
    )
    status = F.col("status")
    value = F.when(status == "ok", F.to_json("record", _JSON_OPTIONS)).when(
        status != "tombstone", F.concat_ws(": ", status, F.hex("message_value"))
    )
    key = (
        F.col("message_key")
        if "message_key" in messages.columns
        else F.lit(None).cast("string")
    )
    return with_decoded_record(messages, catalog, columns or METRIC_COLUMNS).select(
        *MESSAGE_ID,
        key.alias("message_key"),
        value.alias("message_value"),
        "message_time",
    )


def _widest_type(sql_types: set[str]) -> str:
    """The type that holds a field whose type differs between schemas."""
    if len(sql_types) == 1:
        return next(iter(sql_types))
    return "double" if sql_types == {"bigint", "double"} else "string"
