"""Readers for input tables at ``<data_dir>/<name>.parquet``, either a single file or a folder of files.

Raw tables can also be read from a raw zone, or from a folder of typed or compacted tables.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from martloom.feeds import (
    MESSAGE_SCHEMA,
    RAW_SCHEMA,
    RAW_TABLE_BY_TOPIC,
    get_typed_schema,
)
from martloom.folders import Folder

INPUT_SCHEMAS = {
    **dict.fromkeys(RAW_TABLE_BY_TOPIC.values(), RAW_SCHEMA),
    "topic_messages": MESSAGE_SCHEMA,
    "avro_messages": (
        "kafka_topic string, kafka_partition int, kafka_offset bigint, "
        "message_time timestamp_ntz, message_value binary"
    ),
    "cdc_envelopes": (
        "log_position bigint, source_name string, source_table string, "
        "record_key string, envelope string, captured_at timestamp_ntz"
    ),
    "api_pages": (
        "pull_id bigint, feed string, attempt int, page_no int, "
        "requested_at timestamp_ntz, http_status int, body string"
    ),
    "record_schemas": "schema_id bigint, subject string, schema_version int, definition string",
}

# Suffix appended to a raw table's name to form its typed table's folder name.
TYPED_SUFFIX = ".typed"
# Marker file indicating that a typed table has caught up with the compaction it was built from.
COMPLETION_MARKER = "_complete"

# Default max bytes per streaming trigger, and the estimated row size used to convert a row limit to bytes.
TRIGGER_BYTES = 256 * 2**30
_BYTES_PER_ROW = 128


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return InputTable(spark, data_dir, name).read()


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def list_existing_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> list[str]:
    return [name for name in names if InputTable(spark, data_dir, name).exists()]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return InputTable(spark, data_dir, name).stream()


class InputTable:
    """An input table whose storage layout is detected from the contents of ``data_dir``.

    Compaction replaces all of a table's files. ``generation`` identifies each compacted version and is empty for
    an append-only table. Streaming progress through one generation does not carry over to another.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self._spark = spark
        self._folder = Folder(spark, data_dir)
        self.name, self.generation = name, ""
        self._reading = {"format": "parquet", "schema": INPUT_SCHEMAS[name]}
        if self._folder.contains(path := f"raw_table={name}"):
            self._reading["recursiveFileLookup"] = "true"
        elif typed_markers := self._folder.find(
            f"{name}{TYPED_SUFFIX}.*/{COMPLETION_MARKER}"
        ):
            path = typed_markers[-1].removesuffix(f"/{COMPLETION_MARKER}")
            self._reading["schema"], self.generation = get_typed_schema(
                name
            ), path.removeprefix(name + TYPED_SUFFIX)
        elif self._folder.contains(path := name + TYPED_SUFFIX):
            self._reading["schema"] = get_typed_schema(name)
        elif compaction_markers := self._folder.find(f"{name}/write=*/_SUCCESS"):
            path = compaction_markers[-1].removesuffix("/_SUCCESS")
            self.generation = (
                "." + path.removeprefix(f"{name}/write=").partition(".")[0]
            )
        else:
            path = f"{name}.parquet"
        self._entry = path

    def exists(self) -> bool:
        return self._folder.contains(self._entry)

    def read(self) -> DataFrame:
        return self._spark.read.load(
            f"{self._folder.path}/{self._entry}", **self._reading
        )

    def stream(self, about_rows: int | None = None) -> DataFrame:
        """Stream the files, oldest first. Each trigger reads whole files, and at least one regardless of size."""
        if not self.exists():
            raise FileNotFoundError(
                f"There is no table {self.name} in {self._folder.path}."
            )
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        path = (
            self._entry
            if self._folder.has_subfolder(self._entry)
            else f"{{{self._entry}}}"
        )
        # By default, it also ignores files more than a week older than the newest file seen.
        reader = self._spark.readStream.option("maxFileAge", "36500d")
        reader = reader.option(
            "maxBytesPerTrigger",
            about_rows * _BYTES_PER_ROW if about_rows else TRIGGER_BYTES,
        )
        return reader.load(f"{self._folder.path}/{path}", **self._reading)
