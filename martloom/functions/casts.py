"""SQL expressions that strictly cast JSON values, returning null for invalid input.

Spark's built-in casts are too permissive for feed data: they accept ``'2024'`` as a date and ``'1d'`` or
``'NaN'`` as a number. These expressions accept only the formats used by the feeds. They never raise and are
independent of ANSI mode and the session time zone.
"""

TEMPORAL_TYPES = ("date", "timestamp_ntz")

_NUMBER_PATTERN = "^[-+0-9.eE]+$"
# Capture groups: year, separator, month and day. Both dashes must be present or both omitted.
_DATE_PATTERN = r"(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"
_UTC_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+]00:00)?)?"

# Years 1 to 9999, in days and microseconds since the Unix epoch.
_EPOCH_DAYS_RANGE = "-719162 AND 2932896"
_EPOCH_MICROS_RANGE = "-62135596800000000 AND 253402300799999999"


def safe_cast_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts ``expr`` to ``sql_type``, returning null for invalid values.

    ``expr`` is a variant or the text of a JSON value. Booleans, dates and timestamps require a variant because the
    JSON type matters: an integer is an epoch offset but a string of digits is not, and ``"true"`` is not a boolean.
    """
    as_string = f"CAST({expr} AS string)"
    if sql_type == "string":
        return as_string
    if sql_type in ("int", "bigint"):
        as_decimal = f"try_cast({as_string} AS decimal(19,0))"
        return f"coalesce(try_cast({as_string} AS {sql_type}), try_cast({as_decimal} AS {sql_type}))"
    if sql_type.startswith("decimal"):
        return f"try_cast({as_string} AS {sql_type})"
    if sql_type == "double":
        as_double = f"try_cast({as_string} AS double)"
        return f"CASE WHEN abs({as_double}) < double('Infinity') AND {as_string} RLIKE '{_NUMBER_PATTERN}' THEN {as_double} END"
    if sql_type == "boolean":
        return f"IF(schema_of_variant({expr}) = 'BOOLEAN', try_cast({expr} AS boolean), NULL)"
    if sql_type == "date":
        epoch_days = f"CAST({_bounded_epoch_sql(expr, _EPOCH_DAYS_RANGE)} AS int)"
        return _if_integer_sql(
            expr, f"date_from_unix_date({epoch_days})", parse_date_sql(as_string)
        )
    if sql_type == "timestamp_ntz":
        epoch_interval = f"INTERVAL '0.000001' SECOND * {_bounded_epoch_sql(expr, _EPOCH_MICROS_RANGE)}"
        as_timestamp = f"try_cast(regexp_extract({as_string}, '^{_UTC_TIMESTAMP_PATTERN}$', 0) AS timestamp_ntz)"
        return _if_integer_sql(
            expr,
            f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {epoch_interval}",
            as_timestamp,
        )
    raise ValueError(f"A JSON value cannot be read as {sql_type}.")


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as ``yyyy-MM-dd`` or ``yyyyMMdd``, returning null for invalid dates."""
    return f"try_cast(regexp_replace(regexp_extract({expr}, r'^{_DATE_PATTERN}$', 0), r'{_DATE_PATTERN}', '$1-$3-$4') AS date)"


def _if_integer_sql(variant: str, if_integer: str, otherwise: str) -> str:
    return f"IF(schema_of_variant({variant}) = 'BIGINT', {if_integer}, {otherwise})"


def _bounded_epoch_sql(variant: str, valid_range: str) -> str:
    epoch_offset = f"try_cast({variant} AS bigint)"
    return f"CASE WHEN {epoch_offset} BETWEEN {valid_range} THEN {epoch_offset} END"
