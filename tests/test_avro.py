"""Tests for the Avro binary codec and the jobs that publish, decode and land framed messages."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.feeds import CHANGE_TOPICS, MESSAGE_ID, SOURCE_FIELDS
from martloom.functions.avro_binary import ARROW_TYPES, AvroField, decode, encode
from martloom.functions.payloads import read_payload
from martloom.plans.capture import avro_change_feed, cdc_unwrap_changes
from martloom.plans.landing import avro_landing_stream
from martloom.sinks.avro_changes import build_avro_schema
from martloom.sources.record_schemas import RecordSchema, avro_type
from tests.brute_force import avro_record
from tests.support import at, message, records, rows, stored_rows, write_tables

FIELD_DEFINITIONS = [
    {"name": "text", "type": "string"},
    {"name": "note", "type": ["null", "string"]},
    {"name": "small", "type": "int"},
    {"name": "large", "type": ["long", "null"]},
    {"name": "share", "type": "double"},
]
PARSED_FIELDS = RecordSchema.parse(
    1, "subject", 1, json.dumps({"fields": FIELD_DEFINITIONS})
).fields
RECORDS = st.fixed_dictionaries(
    {
        "text": st.text(max_size=200),
        "note": st.none() | st.text(),
        "small": st.integers(-(2**31), 2**31 - 1),
        "large": st.none() | st.integers(-(2**63), 2**63 - 1),
        "share": st.floats(allow_nan=False),
    }
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def encode_records(batch: list[dict], fields=PARSED_FIELDS) -> list[bytes]:
    columns = {
        name: pa.array([record[name] for record in batch], ARROW_TYPES[data_type])
        for name, data_type, _ in fields
    }
    return encode(columns, fields).to_pylist()


def decode_records(bodies: list[bytes]) -> list[dict | None]:
    columns, valid_mask = decode(pa.array(bodies, pa.binary()), PARSED_FIELDS)
    return [
        record if is_valid else None
        for record, is_valid in zip(pa.table(columns).to_pylist(), valid_mask)
    ]


def test_encoding_matches_avro_specification_example():
    assert encode_records(
        [{"a": 27, "b": "foo"}], [AvroField("a", "long"), AvroField("b", "string")]
    ) == [b"\x36\x06foo"]


@hypothesis_settings
@given(st.lists(RECORDS, min_size=1, max_size=5))
def test_records_round_trip(batch):
    bodies = encode_records(batch)
    assert [avro_record(body, FIELD_DEFINITIONS) for body in bodies] == batch
    assert decode_records(bodies) == batch


@hypothesis_settings
@given(RECORDS, st.integers(0, 40), st.binary(max_size=12), st.integers(0, 40))
def test_corrupt_body_does_not_affect_other_records(
    record, start, inserted_bytes, num_removed
):
    (body,) = encode_records([record])
    corrupt_body = body[:start] + inserted_bytes + body[start + num_removed :]
    assert repr(decode_records([body, corrupt_body, body])) == repr(
        [
            avro_record(encoded, FIELD_DEFINITIONS)
            for encoded in (body, corrupt_body, body)
        ]
    )


def load_registered_fields(data_dir: str) -> dict[int, list[dict]]:
    schemas = stored_rows(data_dir, "record_schemas")
    return {
        row["schema_id"]: json.loads(row["definition"])["fields"] for row in schemas
    }


def decode_messages_individually(data_dir: str) -> dict[tuple, dict]:
    """Return each message's decode status, schema id and non-null fields, keyed by message id."""
    schemas = load_registered_fields(data_dir)

    def decode_message(value: bytes | None) -> dict:
        if value is None:
            return {"status": "tombstone"}
        if len(value) < 5 or value[0]:
            return {"status": "bad_frame"}
        schema_id = int.from_bytes(value[1:5])
        if schema_id not in schemas:
            return {"status": "unknown_schema", "schema_id": schema_id}
        record = avro_record(value[5:], schemas[schema_id])
        return {
            "status": "ok" if record else "bad_body",
            "schema_id": schema_id,
        } | get_non_null_fields(record or {})

    return {
        get_message_id(row): decode_message(row["message_value"])
        for row in stored_rows(data_dir, "avro_messages")
    }


def get_message_id(row: dict) -> tuple:
    return tuple(row[name] for name in MESSAGE_ID)


def get_non_null_fields(row: dict) -> dict:
    return {
        name: value
        for name, value in row.items()
        if value is not None and name not in MESSAGE_ID
    }


@pytest.fixture
def mixed_versions_dir(tmp_path) -> str:
    """Write three versions of one schema, along with valid and deliberately malformed messages."""
    versions = {
        1: [{"name": "clicks", "type": "int"}],
        2: [
            {"name": "date", "type": "string"},
            {"name": "clicks", "type": "long"},
            {"name": "reach", "type": "long", "default": 0},
        ],
        3: [
            {"name": "clicks", "type": "int"},
            {"name": "device", "type": ["null", "string"]},
            {"name": "date", "type": "string"},
        ],
    }
    topic = "marketing.fb_ads"
    subject = {"subject": f"{topic}-value"}
    schemas = [
        subject
        | {
            "schema_id": version,
            "schema_version": version,
            "definition": json.dumps({"fields": fields}),
        }
        for version, fields in versions.items()
    ]
    values = [b"\0\0\0\0\1\x0e", b"\0\0\0\0\2\x02d\x04\x06", b"\0\0\0\0\3\x01\x00\x02d"]
    values += [
        None,
        b"",
        b"\0\0\0\0",
        b'{"clicks":1}',
        b"\0\xff\xff\xff\xff\x0e",
        b"\0\0\0\0\1",
        b"\0\0\0\0\1\x0e\x0e",
    ]
    metadata = {
        "kafka_topic": topic,
        "kafka_partition": 0,
        "message_time": at("2025-01-01"),
    }
    messages = [
        metadata | {"kafka_offset": offset, "message_value": value}
        for offset, value in enumerate(values)
    ]
    return write_tables(
        tmp_path, record_schemas=schemas, avro_messages=messages + messages[:2]
    )


def test_valid_messages_land_as_json(spark, sample_dir):
    landed_rows = records(avro_landing_stream(spark, sample_dir))
    expected = {
        message_id: {
            name: value
            for name, value in fields.items()
            if name not in ("status", "schema_id")
        }
        for message_id, fields in decode_messages_individually(sample_dir).items()
        if fields["status"] == "ok"
    }
    assert len(landed_rows) == len(expected)
    assert {
        get_message_id(row): json.loads(row["record_value"]) for row in landed_rows
    } == expected


def test_field_with_changed_type_lands_for_every_schema_version(spark, tmp_path):
    bodies = {"string": b"\x02x", "long": b"\x0e"}
    schemas, messages = [], []
    for version, (data_type, body) in enumerate(bodies.items()):
        definition = json.dumps(
            {"fields": [{"name": "campaign_id", "type": data_type}]}
        )
        schemas.append(
            {
                "schema_id": version,
                "subject": "",
                "schema_version": version,
                "definition": definition,
            }
        )
        messages.append(
            message("raw_fb_ads", version, None)
            | {"message_value": version.to_bytes(5) + body}
        )
    landed_df = avro_landing_stream(
        spark, write_tables(tmp_path, record_schemas=schemas, avro_messages=messages)
    )
    assert rows(landed_df, "record_value") == [
        ('{"campaign_id":"7"}',),
        ('{"campaign_id":"x"}',),
    ]


@pytest.mark.parametrize(
    "written, wanted, readable",
    [
        ("int", "double", True),
        ("long", "int", False),
        ("string", ["null", "string"], True),
        (["null", "string"], "string", False),
    ],
)
def test_schema_resolution_allows_only_type_widening(written, wanted, readable):
    writer, reader = (
        RecordSchema.parse(
            1, "subject", 1, json.dumps({"fields": [{"name": "a", "type": data_type}]})
        )
        for data_type in (written, wanted)
    )
    assert reader.unreadable_fields(writer) == ([] if readable else ["a"])


LOGICAL_VALUES = {
    "boolean": st.booleans(),
    "date": st.dates(),
    "timestamp_ntz": st.datetimes(),
    "decimal(18,2)": st.decimals(
        "-9999999999999999.99", "9999999999999999.99", places=2
    ),
}


@hypothesis_settings
@given(
    st.lists(
        st.fixed_dictionaries(
            {name: st.none() | strategy for name, strategy in LOGICAL_VALUES.items()}
        ),
        min_size=1,
    )
)
def test_booleans_dates_timestamps_and_decimals_round_trip(batch):
    definitions = [
        {"name": name, "type": ["null", avro_type(name)]} for name in LOGICAL_VALUES
    ]
    fields = RecordSchema.parse(
        1, "subject", 1, json.dumps({"fields": definitions})
    ).fields
    bodies = encode_records(batch, fields)
    columns, valid_mask = decode(pa.array(bodies), fields)
    assert (
        valid_mask.all()
        and pa.table(columns).to_pylist()
        == [avro_record(body, definitions) for body in bodies]
        == batch
    )


def test_decimals_use_minimal_byte_length():
    bodies = encode_records(
        [{"n": number} for number in (0, 127, 128, -128, -129)],
        [AvroField("n", "decimal(18,0)")],
    )
    assert [body.hex() for body in bodies] == [
        "0200",
        "027f",
        "040080",
        "0280",
        "04ff7f",
    ]


def test_cdc_records_match_across_source_avro_and_landed_payloads(
    spark, sample_dir, tmp_path
):
    for _ in range(2):
        landed_df = avro_change_feed(spark, sample_dir, output_dir=str(tmp_path))
    all_fields = {"__deleted": "string"} | {
        name: data_type
        for fields in SOURCE_FIELDS.values()
        for name, data_type in fields.items()
    }

    def parse_changes(df, payload_column: str) -> list[dict]:
        parsed_df = read_payload(df, all_fields, source=payload_column, keep=df.columns)
        return records(parsed_df.sort("source_name", "log_position"))

    source_changes = parse_changes(
        cdc_unwrap_changes(spark, sample_dir).drop("deleted"), "message_value"
    )
    for source_row, landed_row in zip(
        source_changes, parse_changes(landed_df, "record_value"), strict=True
    ):
        raw_table = CHANGE_TOPICS[source_row["kafka_topic"]]
        decoded = avro_record(
            bytes.fromhex(landed_row["body_hex"]),
            json.loads(build_avro_schema(raw_table))["fields"],
        )
        assert list(decoded) == sorted(["__deleted", *SOURCE_FIELDS[raw_table]])
        assert all(
            source_row[name] == value == landed_row[name]
            for name, value in decoded.items()
        )
        assert (landed_row["raw_table"], landed_row["record_key"]) == (
            raw_table,
            source_row["record_key"] or "",
        )
        assert landed_row["filled_fields"] == len(get_non_null_fields(decoded))
