"""Tests for JSON payload parsing. The malformed payloads are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martloom.functions.payloads import is_json, read_payload
from tests.support import records

NOON = datetime(2024, 3, 31, 12)

# For each SQL type, JSON literals mapped to their expected parsed values.
PARSE_CASES_BY_TYPE = {
    "string": {
        '" a É "': " a É ",
        '""': "",
        "1000000000405": "1000000000405",
        "true": "true",
        "null": None,
    },
    "int": {
        "7": 7,
        '"-7"': -7,
        "1e2": 100,
        "2147483648": None,
        '""': None,
        '"n/a"': None,
        "true": None,
        "[1]": None,
    },
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        '"12"': 12,
        '"12,50"': None,
    },
    "decimal(12,2)": {
        "1.005": Decimal("1.01"),
        '"-1.005"': Decimal("-1.01"),
        "1.25e1": Decimal("12.50"),
        "9999999999.995": None,
        '"12,50"': None,
        "{}": None,
    },
    "double": {
        "0.1": 0.1,
        '"2e-3"': 0.002,
        "3": 3.0,
        '"NaN"': None,
        '"Infinity"': None,
        '"1d"': None,
        "1e999": None,
    },
    "date": {
        '"2024-02-29"': date(2024, 2, 29),
        '"20240229"': date(2024, 2, 29),
        "19782": date(2024, 2, 29),
        "-1": date(1969, 12, 31),
        "20240229": None,
        '"19782"': None,
        '"2024-02-30"': None,
        '"2024-0229"': None,
        '"2024"': None,
        '"0000-01-01"': None,
        '""': None,
        "true": None,
    },
    "timestamp_ntz": {
        '"2024-03-31T12:00:00"': NOON,
        '"2024-03-31 12:00:00Z"': NOON,
        '"2024-03-31T12:00:00.25+00:00"': NOON.replace(microsecond=250_000),
        '"2024-03-31T02:30:00Z"': datetime(2024, 3, 31, 2, 30),
        "1711886400000001": NOON.replace(microsecond=1),
        "9223372036854775807": None,
        '"2024-03-31T25:00:00"': None,
        '"yesterday"': None,
        '""': None,
    },
}

VALID_JSON = [
    '{"a":1}',
    ' {"a":{"b":[]}}\n',
    "{}",
    "[]",
    "[1,{}]",
    '"text"',
    "12",
    "null",
    "false",
]
INVALID_JSON = [
    None,
    "",
    " ",
    '{"a":1',
    '{"a":1} junk',
    "{}{}",
    "{},{}",
    "{'a':1}",
    "1,2",
    "1],[2",
    "NaN",
    "x",
]
INVALID_JSON += ['{"a":1},{"_martloom_end":1}', '1,"_martloom_end"']


@pytest.mark.parametrize("sql_type", PARSE_CASES_BY_TYPE)
@pytest.mark.parametrize("ansi, zone", [(True, "UTC"), (False, "Europe/Berlin")])
def test_parsing_is_independent_of_ansi_mode_and_time_zone(
    spark, settings, sql_type, ansi, zone
):
    settings({"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone})
    payloads = [(text, f'{{"value":{text}}}') for text in PARSE_CASES_BY_TYPE[sql_type]]
    raw_df = spark.createDataFrame(payloads, "text string, record_value string")
    parsed_rows = records(read_payload(raw_df, {"value": sql_type}, keep=["text"]))
    assert {row["text"]: row["value"] for row in parsed_rows} == PARSE_CASES_BY_TYPE[
        sql_type
    ]


def test_is_json_requires_exactly_one_complete_value(spark):
    input_df = spark.createDataFrame(
        [(text,) for text in VALID_JSON + INVALID_JSON], "text string"
    )
    actual = dict(input_df.select("text", is_json("text")).collect())
    assert actual == dict.fromkeys(VALID_JSON, True) | dict.fromkeys(
        INVALID_JSON, False
    )


def test_reads_only_top_level_fields_of_well_formed_objects(spark):
    expected = {
        '{"a":1,"b":"x"}': (1, "x", False, True),
        '{"a":"junk","b":"x","__deleted":"true"}': (None, "x", True, True),
        '{"A":1,"extra":{"a":2,"__deleted":"true"}}': (None, None, False, True),
        '{"a":1,"b":"cut of': (None, None, False, False),
        '{"a":1} junk': (None, None, False, False),
        '[{"a":1}]': (None, None, False, False),
        "null": (None, None, False, False),
        None: (None, None, False, False),
    }
    raw_df = spark.createDataFrame(
        [(text,) for text in expected], "record_value string"
    )
    parsed_df = read_payload(raw_df, {"a": "int", "b": "string"}, keep=["record_value"])
    assert {row.record_value: row[:4] for row in parsed_df.collect()} == expected


def test_decimal_is_rounded_from_full_precision(spark):
    raw_df = spark.createDataFrame(
        [('{"bare": 1.00499999999999999, "tie": -1.005}',)], "record_value string"
    )
    parsed_row = read_payload(
        raw_df, dict.fromkeys(["bare", "tie"], "decimal(12,2)")
    ).first()
    assert (str(parsed_row.bare), str(parsed_row.tie)) == ("1.00", "-1.01")


def test_unsupported_type_is_rejected(spark):
    with pytest.raises(ValueError, match="binary"):
        read_payload(spark.sql("SELECT '{}' AS record_value"), {"a": "binary"})
