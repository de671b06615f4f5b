"""Tests that retrying partially completed tasks does not cause duplicates or incorrect counts."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from martloom.sinks.raw_zone import RawZone
from martloom.sinks.topics import Topic
from tests.support import make_input_df, message, rows


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it has emitted them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor went away.")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_published_offsets_have_no_gaps_or_duplicates(spark, tmp_path):
    messages_df = spark.range(0, 100, numPartitions=2).selectExpr(
        "string(id) AS message_value",
        "TIMESTAMP_NTZ '2025-01-01' AS message_time",
        "id % 3 AS pull_id",
    )
    topic = Topic(spark, str(tmp_path), "marketing.fb_ads")
    assert topic.publish(fail_first_task_attempt(messages_df)) == 100
    assert rows(topic.read(), "kafka_partition", "kafka_offset") == [
        divmod(i, 50) for i in range(100)
    ]


def test_messages_are_landed_and_counted_exactly_once(spark, tmp_path):
    raw_zone = RawZone(spark, str(tmp_path))
    for batch_offsets in (range(30), range(20, 60)):
        messages_df = make_input_df(
            spark,
            "topic_messages",
            [message("raw_fb_ads", offset, {}) for offset in batch_offsets],
        )
        assert raw_zone.land(fail_first_task_attempt(messages_df)) == {"raw_fb_ads": 30}
    assert rows(raw_zone.table("raw_fb_ads"), "kafka_offset") == [
        (offset,) for offset in range(60)
    ]
