"""Strict, single-pass parsing of JSON string columns.

Spark's JSON functions stop after the first value, so they accept ``{"a":1} and then junk``. To detect trailing
content, the input is wrapped in an array and followed by a sentinel. The sentinel is the second element only
if the input was exactly one value, so validation needs no second parse. It is randomly generated so that
payloads cannot spoof it.
"""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.feeds import DELETE_FLAG
from martloom.functions.casts import TEMPORAL_TYPES, safe_cast_sql

_SENTINEL = f"_end_{secrets.token_hex(6)}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE = " \t\r\n"


def _wrap_with_sentinel(source: str, sentinel_json: str) -> Column:
    return F.concat(F.lit("["), source, F.lit(f",{sentinel_json}]"))


def _parse_objects(source: str, fields: Mapping[str, str]) -> Column:
    fields_ddl = ", ".join(
        f"`{field}` {sql_type}"
        for field, sql_type in {**fields, _SENTINEL: "int"}.items()
    )
    return F.from_json(
        _wrap_with_sentinel(source, f'{{"{_SENTINEL}":1}}'),
        f"array<struct<{fields_ddl}>>",
        _STRICT_JSON_OPTIONS,
    )


def with_pushdown_barrier(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown so downstream filters reuse its result.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would reparse
    the payload for every field in the predicate. Generator output is not inlined.
    """
    return rows.withColumn(output_col, F.explode_outer(F.array(expr)))


def is_json(source: str) -> Column:
    """Check whether the column contains exactly one JSON value of any type. The result is never null."""
    # Fast path: most values are objects, which can be validated without extracting any fields.
    object_sentinel = F.get(_parse_objects(source, {}), 1)[_SENTINEL]
    string_sentinel = F.get(
        F.from_json(
            _wrap_with_sentinel(source, f'"{_SENTINEL}"'),
            "array<string>",
            _STRICT_JSON_OPTIONS,
        ),
        1,
    )
    return object_sentinel.eqNullSafe(1) | string_sentinel.eqNullSafe(_SENTINEL)


def first_json_char(source: str) -> Column:
    """Return the first non-whitespace character, which distinguishes JSON objects, arrays and scalars."""
    return F.substring(F.ltrim(source, F.lit(_WHITESPACE)), 1, 1)


def with_parsed_json(rows: DataFrame, source: str, output_col: str) -> DataFrame:
    """Parse ``source`` into ``output_col`` for use with :func:`extract_json_value`. Invalid JSON yields null."""
    parsed_df = with_pushdown_barrier(
        rows,
        output_col,
        F.try_parse_json(_wrap_with_sentinel(source, f'"{_SENTINEL}"')),
    )
    return parsed_df.withColumn(
        output_col,
        F.when(
            F.try_variant_get(output_col, "$[1]", "string") == _SENTINEL,
            F.col(output_col),
        ),
    )


def extract_json_value(parsed_col: str, path: str, sql_type: str) -> Column:
    """Extract the value at a path such as ``.paging.next``. Any part that cannot be cast to ``sql_type`` is null."""
    return F.try_variant_get(parsed_col, f"$[0]{path}", sql_type)


def with_json_struct(
    rows: DataFrame, source: str, output_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse ``source`` into the struct column ``output_col``, which is null unless the input is a JSON object.

    ``fields`` maps the top-level fields to extract to ``string`` or ``variant``; all others are skipped.
    Pass the column through a generator before filtering on it; see :func:`with_pushdown_barrier`.
    """
    validated_struct = F.expr(
        f"IF(get({output_col}, 1).{_SENTINEL} = 1, get({output_col}, 0), NULL)"
    )
    return rows.withColumn(output_col, _parse_objects(source, fields)).withColumn(
        output_col, validated_struct
    )


def read_payload(
    rows: DataFrame,
    fields: Mapping[str, str],
    *,
    source: str = "record_value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one typed column per payload field, followed by ``deleted``, ``is_object`` and the ``keep`` columns.

    Missing or invalid fields are null, as are all fields if the payload is not a JSON object. The fields are
    emitted by a generator, so each is parsed and cast once regardless of how many filters reference it.
    """
    # Fractional numbers parsed as strings pass through a double, whereas variants preserve full precision.
    variant_types = (*TEMPORAL_TYPES, "decimal", "boolean")
    parse_schema = {
        name: "variant" if sql_type.startswith(variant_types) else "string"
        for name, sql_type in fields.items()
    }
    field_exprs = [
        f"{safe_cast_sql(f'payload.`{name}`', sql_type)} AS `{name}`"
        for name, sql_type in fields.items()
    ]
    field_exprs += [
        f"payload.{DELETE_FLAG} <=> 'true' AS deleted",
        "payload IS NOT NULL AS is_object",
    ]
    parsed_df = with_json_struct(
        rows, source, "payload", parse_schema | {DELETE_FLAG: "string"}
    )
    return parsed_df.selectExpr(
        f"inline(array(struct({', '.join(field_exprs)})))", *keep
    )
