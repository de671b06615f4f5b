"""End-to-end jobs: full warehouse builds from the raw tables, and source-to-mart pipelines for each source type."""

from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds import (
    MODELLED_CHANGE_TABLES,
    MODELLED_TABLES,
    RAW_SCHEMA,
    TOPIC_BY_RAW_TABLE,
)
from martloom.folders import resolve_output_folder
from martloom.models import ads
from martloom.models.graph import Models
from martloom.models.incremental import AppendOnlyAdFact
from martloom.operators.joins import union_all
from martloom.run_calendar import Calendar
from martloom.sinks.backfill import Backfill
from martloom.sinks.publishing import publish_json
from martloom.sinks.raw_zone import RAW_TABLES, RawZone
from martloom.sinks.tables import Table, empty_dataframe, rebuild, time_label
from martloom.sources.api_feeds import AD_FEEDS
from martloom.sources.api_pages import DAYS_BACK, read_pages
from martloom.sources.tables import (
    InputTable,
    list_existing_tables,
    read_table,
    read_tables,
)
from martloom.streaming.landing import Landing
from martloom.warehouse import (
    STAGED_TABLES,
    Warehouse,
    build_report,
    health_report,
    parse_staged_tables,
)


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    full_refresh: bool = False,
    hard_deletes: bool = False,
) -> DataFrame:
    """Build every model, take the customer snapshot, test the stored marts, and report one row per model.

    Each row has the model's size and failed test count. A later build into the same folder overwrites the tables,
    appends to the daily ad fact table unless ``full_refresh`` is set, and merges the snapshot. With ``hard_deletes``,
    the merge closes the versions of customers who are deleted or missing from the source.
    """
    models = Models(partial(_raw_table, spark, data_dir))
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, output_dir), models, hard_deletes
    )
    return build_report(
        warehouse.build(as_of or Calendar.current().report_day, full_refresh)
    )


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Run one scheduled cycle: ingest the backlog, refresh and test all models, and close deleted customers' history.

    A new warehouse is first built from only the input raw tables, which are not modified. Returns the full run log,
    with one row per run and relation. Rerunning an already completed ``run_time`` changes no data.
    """
    calendar = Calendar.current()
    folder = resolve_output_folder(spark, output_dir)
    run_time = run_time or calendar.landing_time
    input_tables = read_tables(
        spark, data_dir, list_existing_tables(spark, data_dir, RAW_TABLES)
    )
    landing = Landing(spark, f"{folder}/{Landing.name}", input_tables, run_time)
    run_log = Table(spark, f"{folder}/run_log")
    # Ingestion does not modify the input rows, so parse them once for the builds before and after it.
    get_typed_inputs = cache(partial(parse_staged_tables, spark, input_tables))

    def create_warehouse(typed_tables: dict[str, DataFrame] | None = None) -> Warehouse:
        return Warehouse(
            spark,
            folder,
            Models(landing.zone.table),
            hard_deletes=True,
            typed=typed_tables,
        )

    def build_and_log(as_of: datetime, snapshot_time: datetime | None) -> None:
        landed_tables = {name: landing.zone.own_rows([name]) for name in STAGED_TABLES}
        typed_landed_tables = parse_staged_tables(
            spark, {name: df for name, df in landed_tables.items() if df.inputFiles()}
        )
        typed_tables = {
            name: union_all([typed_landed_tables[name], df])
            for name, df in get_typed_inputs().items()
        }
        report_df = health_report(
            create_warehouse(typed_tables).build(as_of.date(), run_time=snapshot_time)
        )
        run_log.append(
            report_df.select(F.lit(run_log.write_count() + 1).alias("run_no"), "*"),
            time_label(snapshot_time),
        )

    if not run_log.exists():
        build_and_log(min(calendar.report_time, run_time), None)
    if run_log.has_write(time_label(run_time)):
        create_warehouse().create_views()
    else:
        landing.catch_up(InputTable(spark, data_dir, "topic_messages"), batch_rows)
        build_and_log(run_time, run_time)
    return run_log.read()


def warehouse_query(
    spark: SparkSession, data_dir: str, *, output_dir: str, sql: str
) -> DataFrame:
    """Run a Spark SQL query over the eleven raw tables and the models of the warehouse in ``output_dir``.

    The raw tables include any rows that ``warehouse_refresh`` has ingested into that folder.
    """
    folder, read_raw_table = resolve_output_folder(spark, output_dir), partial(
        _raw_table, spark, data_dir
    )
    if Table(spark, f"{folder}/run_log").exists():
        read_raw_table = RawZone(
            spark,
            f"{folder}/{Landing.name}/raw",
            {name: read_raw_table(name) for name in RAW_TABLES},
        ).table
    Warehouse(spark, folder, Models(read_raw_table)).create_views()
    return spark.sql(sql)


def sources_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Build every model directly from the CDC log and the API responses, without a broker.

    Both are ingested idempotently into one raw zone under ``output_dir``, so reruns duplicate no change or extract.
    The job resumes from any ``database_backfill`` in the same folder and returns the ``warehouse_build`` report.
    Changes are ordered by log position, not arrival. If a feed fails, the rest is ingested but no model is built.
    """
    folder = resolve_output_folder(spark, output_dir)
    backfill = Backfill(spark, f"{folder}/backfill")
    backfill.follow_changes(read_table(spark, data_dir, "cdc_envelopes"))
    publish_run = publish_json(
        read_pages(spark, data_dir), f"{folder}/topics", days_back=days_back
    )
    backfill.zone.land(
        union_all(publication.topic.read() for publication in publish_run.published)
    )
    # Fail before building: the ad fact table never reprocesses a stored day, so a failed feed would leave a gap.
    publish_run.raise_errors()
    warehouse = Warehouse(
        spark, folder, Models(backfill.zone.table, change_order=backfill.change_order())
    )
    return build_report(warehouse.build(as_of or Calendar.current().sources_day))


def changes_to_customer_360(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Ingest the CDC backlog on top of the raw tables, then rebuild the customer dimension as of ``run_time``.

    New rows are written to the output folder with ``run_time`` as their load time, and the input tables are not
    modified. Ingestion is idempotent, so a rerun produces the same dimension.
    """
    folder = resolve_output_folder(spark, output_dir)
    run_time = run_time or Calendar.current().landing_time
    existing_tables = read_tables(spark, data_dir, MODELLED_CHANGE_TABLES)
    landing = Landing(spark, f"{folder}/customer_landing", existing_tables, run_time)
    is_required_topic = F.col("kafka_topic").isin(
        [TOPIC_BY_RAW_TABLE[name] for name in existing_tables]
    )
    backlog = InputTable(spark, data_dir, "topic_messages")
    landing.catch_up(
        backlog,
        batch_rows,
        prepare=lambda messages_df: messages_df.filter(is_required_topic),
    )
    return rebuild(
        Models(landing.zone.table).customer_360(run_time.date()),
        f"{folder}/dim_customer_360",
    )


def api_to_campaign_roi(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Publish the ad API responses, ingest the messages, and rebuild the daily ad fact table and campaign ROI.

    The result has the schema of ``fct_campaign_roi`` but covers only the data this job has ingested into its output
    folder. If one feed fails, the other is still loaded before the job raises the error.
    """
    folder = resolve_output_folder(spark, output_dir)
    publish_run = publish_json(
        read_pages(spark, data_dir), f"{folder}/topics", AD_FEEDS, days_back
    )
    raw_zone = RawZone(spark, f"{folder}/ad_landing")
    raw_zone.land(
        union_all(publication.topic.read() for publication in publish_run.published)
    )
    fact_table = AppendOnlyAdFact(spark, f"{folder}/fct_ad_performance_daily")
    fact_table.rebuild(Models(raw_zone.table).ad_reports())
    roi_df = rebuild(ads.campaign_roi(fact_table.read()), f"{folder}/fct_campaign_roi")
    publish_run.raise_errors()
    return roi_df


def _raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from the input folder, or return an empty DataFrame if it is missing and no model uses it."""
    table = InputTable(spark, data_dir, name)
    return (
        table.read()
        if name in MODELLED_TABLES or table.exists()
        else empty_dataframe(spark, RAW_SCHEMA)
    )
