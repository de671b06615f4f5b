"""Registered Avro record schemas for the binary topics."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.avro_binary import ARROW_TYPES, AvroField
from martloom.sources.tables import read_table

log = logging.getLogger(__name__)

# The schema version used to publish and validate records.
ACTIVE_SCHEMA_VERSION = 2
# The registry is configuration shipped to every task, so it must stay small.
MAX_SCHEMAS = 10_000

# The (writer type, reader type) promotions allowed by Avro schema resolution.
_PROMOTIONS = {("int", "long"), ("int", "double"), ("long", "double")}
# Avro equivalents of SQL types, where the declarations differ.
_SQL_TO_AVRO_TYPES = {
    "bigint": "long",
    "date": {"type": "int", "logicalType": "date"},
    "timestamp_ntz": {"type": "long", "logicalType": "timestamp-micros"},
}


@dataclass(frozen=True)
class RecordSchema:
    schema_id: int
    subject: str
    version: int
    fields: tuple[AvroField, ...]
    # The names of the fields that declare a default.
    defaulted: frozenset[str]

    @classmethod
    def parse(
        cls, schema_id: int, subject: str, version: int, definition: str
    ) -> "RecordSchema":
        declared_fields = json.loads(definition)["fields"]
        defaulted = frozenset(
            field["name"] for field in declared_fields if "default" in field
        )
        return cls(
            schema_id,
            subject,
            version,
            tuple(map(_parse_field, declared_fields)),
            defaulted,
        )

    def unreadable_fields(self, writer_schema: "RecordSchema") -> list[str]:
        """Return the names of fields that are incompatible with ``writer_schema`` under Avro schema resolution."""
        writer_fields = {field.name: field for field in writer_schema.fields}

        def is_resolvable(reader: AvroField) -> bool:
            writer = writer_fields.get(reader.name)
            if writer is None:
                return reader.name in self.defaulted
            is_null_compatible = (
                writer.null_branch is None or reader.null_branch is not None
            )
            return is_null_compatible and (
                writer.kind == reader.kind or (writer.kind, reader.kind) in _PROMOTIONS
            )

        return [field.name for field in self.fields if not is_resolvable(field)]


class SchemaCatalog:
    """An in-memory schema registry loaded from a ``record_schemas`` table.

    Schemas that are not flat records of supported types are listed in ``unsupported`` without affecting the others.
    """

    def __init__(self, schemas_df: DataFrame):
        rows = schemas_df.select(
            "schema_id", "subject", "schema_version", "definition"
        ).take(MAX_SCHEMAS + 1)
        if len(rows) > MAX_SCHEMAS:
            raise ValueError(f"The schema table has more than {MAX_SCHEMAS} rows.")
        self.schemas: list[RecordSchema] = []
        self.unsupported: list[int] = []
        for row in sorted(rows):
            try:
                self.schemas.append(RecordSchema.parse(*row))
            except (ValueError, KeyError, TypeError) as error:
                log.warning("Schema %s cannot be used: %r", row.schema_id, error)
                self.unsupported.append(row.schema_id)

    def has_topic(self, topic: str) -> bool:
        return any(schema.subject == f"{topic}-value" for schema in self.schemas)

    def for_topic(
        self, topic: str, version: int = ACTIVE_SCHEMA_VERSION
    ) -> RecordSchema | None:
        """Return the given version of a topic's value schema, or None if it is not registered."""
        lookup_key = (f"{topic}-value", version)
        return next(
            (
                schema
                for schema in self.schemas
                if (schema.subject, schema.version) == lookup_key
            ),
            None,
        )


def read_catalog(spark: SparkSession, data_dir: str) -> SchemaCatalog:
    return SchemaCatalog(read_table(spark, data_dir, "record_schemas"))


def avro_type(sql_type: str) -> str | dict:
    """Return the Avro type declaration for a SQL type."""
    if sql_type.startswith("decimal"):
        decimal = ARROW_TYPES[sql_type]
        return {
            "type": "bytes",
            "logicalType": "decimal",
            "precision": decimal.precision,
            "scale": decimal.scale,
        }
    return _SQL_TO_AVRO_TYPES.get(sql_type, sql_type)


def _resolve_type_name(declaration: dict) -> str:
    """Return the logical type name if it is recognized, otherwise the underlying type, as the Avro spec requires."""
    match declaration.get("logicalType"), declaration["type"]:
        case "decimal", "bytes":
            return f"decimal({declaration['precision']},{declaration.get('scale', 0)})"
        case ("date", "int") | ("timestamp-micros", "long"):
            return declaration["logicalType"]
        case _:
            return declaration["type"]


def _parse_field(declaration: dict) -> AvroField:
    name = declaration["name"]
    field_type = declaration["type"]
    null_branch = None
    if isinstance(field_type, list) and len(field_type) == 2 and "null" in field_type:
        null_branch = field_type.index("null")
        field_type = field_type[1 - null_branch]
    field_type = (
        _resolve_type_name(field_type) if isinstance(field_type, dict) else field_type
    )
    if not isinstance(field_type, str) or field_type not in ARROW_TYPES:
        raise ValueError(
            f"The field {name} has the unsupported type {declaration['type']}."
        )
    return AvroField(name, field_type, null_branch)
