"""Publish extracted records to topics. Each feed runs as a separate Spark job, so failures are isolated."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.concurrency import run_concurrently
from martloom.functions.arithmetic import zero_if_null
from martloom.operators.joins import union_all
from martloom.sinks.topics import Topic
from martloom.sources.api_feeds import API_FEEDS, ApiFeed
from martloom.sources.api_pages import (
    ATTEMPT,
    DAYS_BACK,
    PULL,
    Extraction,
    unread_outcomes,
)
from martloom.sources.avro_messages import encode_framed_record
from martloom.sources.record_schemas import SchemaCatalog

log = logging.getLogger(__name__)


class Publication(NamedTuple):
    """The extraction and target topic of a successfully published feed."""

    extraction: Extraction
    topic: Topic


class PublishingRun(NamedTuple):
    """The result of a publishing run: successful publications, and errors by feed name."""

    published: list[Publication]
    errors: dict[str, Exception]

    def raise_errors(self) -> None:
        """Raise an ExceptionGroup if any feed failed. Use this where a missing feed would otherwise go unnoticed."""
        if self.errors:
            raise ExceptionGroup(
                f"Feeds failed: {', '.join(self.errors)}.", list(self.errors.values())
            )


def publish_json(
    pages: DataFrame,
    folder: str,
    feeds: Sequence[ApiFeed] = API_FEEDS,
    days_back: int = DAYS_BACK,
) -> PublishingRun:
    def serialize(feed: ApiFeed, records: DataFrame) -> Column:
        return F.to_json(
            F.struct(*records.drop("pull_id").columns), {"ignoreNullFields": "false"}
        )

    return _publish(pages, folder, feeds, days_back, serialize, "string")


def publish_avro(
    pages: DataFrame,
    folder: str,
    catalog: SchemaCatalog,
    feeds: Sequence[ApiFeed] = API_FEEDS,
    days_back: int = DAYS_BACK,
) -> PublishingRun:
    """Publish records as framed Avro messages, skipping feeds that have no registered schema."""

    def serialize(feed: ApiFeed, records: DataFrame) -> Column:
        return encode_framed_record(records, catalog.for_topic(feed.topic))

    registered_feeds = [feed for feed in feeds if catalog.for_topic(feed.topic)]
    return _publish(pages, folder, registered_feeds, days_back, serialize, "binary")


def _publish(
    pages: DataFrame,
    folder: str,
    feeds: Sequence[ApiFeed],
    days_back: int,
    serialize: Callable[[ApiFeed, DataFrame], Column],
    value_type: str,
) -> PublishingRun:
    """Publish feeds concurrently, logging and returning any errors. Raise only if every feed fails."""

    def publish_feed(feed: ApiFeed) -> Publication:
        extraction = Extraction(pages, feed, days_back)
        records = extraction.wire_records()
        topic = Topic(pages.sparkSession, folder, feed.topic, value_type)
        sent_at = F.col("extracted_at").cast("timestamp_ntz").alias("message_time")
        count = topic.publish(
            records.select(
                serialize(feed, records).alias("message_value"), sent_at, "pull_id"
            )
        )
        log.info("Published %d records to %s.", count, topic.name)
        return Publication(extraction, topic)

    jobs = run_concurrently(
        pages.sparkSession, {feed.name: partial(publish_feed, feed) for feed in feeds}
    )
    errors = {name: job.exception() for name, job in jobs.items() if job.exception()}
    for name, error in errors.items():
        log.error("The feed %s failed and published nothing.", name, exc_info=error)
    run = PublishingRun(
        [job.result() for name, job in jobs.items() if name not in errors], errors
    )
    if not run.published:
        run.raise_errors()
    return run


def pull_report(pages: DataFrame, publications: Sequence[Publication]) -> DataFrame:
    """Return one row per pull with its attempt count, status, error and the number of messages in its topic."""
    unread_pages = pages.filter(
        ~F.col("feed").isin([extraction.feed.name for extraction, _ in publications])
    )
    report_inputs = [
        unread_outcomes(unread_pages).withColumn("message", F.lit(None).cast("int"))
    ]
    for extraction, topic in publications:
        report_inputs.append(
            extraction.outcomes.select(*ATTEMPT, "outcome", "records", "accepted")
        )
        message_columns = {"feed": F.lit(extraction.feed.name), "message": F.lit(1)}
        report_inputs.append(
            topic.read().select("pull_id").withColumns(message_columns)
        )
    any_accepted = F.some("accepted")
    accepted_records = zero_if_null(F.sum(F.when(F.col("accepted"), F.col("records"))))
    grouped_by_pull = union_all(report_inputs).groupBy(*PULL)
    return grouped_by_pull.agg(
        F.count("attempt").alias("attempts"),
        F.when(any_accepted, "published").otherwise("failed").alias("status"),
        F.when(~any_accepted, F.max_by("outcome", "attempt")).alias("error"),
        F.count("message").alias("records_published"),
        (accepted_records - F.count("message")).alias("records_outside_window"),
    ).filter(F.col("attempts") > 0)
