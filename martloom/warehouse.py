"""The warehouse: six staging views over the raw tables, four materialized marts and the customer snapshot."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.concurrency import gather_results
from martloom.feeds import get_typed_schema
from martloom.folders import ScratchTable, materialize
from martloom.functions.arithmetic import to_money, zero_if_null
from martloom.models import ads, staging
from martloom.models.graph import STAGING_VIEWS, Models
from martloom.models.history import Snapshot
from martloom.models.incremental import AppendOnlyAdFact
from martloom.operators.joins import union_with_label, union_all
from martloom.quality.data_tests import MART_TESTS, Totals, run_data_tests
from martloom.sinks.raw_zone import RAW_TABLES
from martloom.sinks.tables import Table, empty_dataframe, rebuild

MATERIALIZATIONS = {
    **dict.fromkeys(STAGING_VIEWS, "view"),
    "dim_customer_360": "table",
    "fct_marketing_attribution": "table",
    "fct_ad_performance_daily": "incremental",
    "fct_campaign_roi": "table",
    "snap_crm_customers": "snapshot",
}
# Source tables of the staging views. Both the build and its report need their payloads.
STAGED_TABLES = tuple(view.replace("stg_", "raw_") for view in STAGING_VIEWS)


def parse_staged_tables(
    spark: SparkSession, raw: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Parse the ``STAGED_TABLES`` and materialize them for reuse. Tables missing from ``raw`` are returned empty."""
    typed = {
        name: staging.typed_rows(raw[name], name)
        for name in STAGED_TABLES
        if name in raw
    }
    empty = {
        name: empty_dataframe(spark, get_typed_schema(name))
        for name in STAGED_TABLES
        if name not in raw
    }
    return (
        gather_results(
            spark, {name: partial(materialize, df) for name, df in typed.items()}
        )
        | empty
    )


class Warehouse:
    """Builds and reads the models over one set of raw tables, storing materialized ones at ``<folder>/<model>``.

    With ``hard_deletes``, the snapshot closes the versions of customers that are deleted or missing from the source.
    ``typed`` provides pre-parsed rows for some raw tables, which the models read instead of parsing the payloads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: Models,
        hard_deletes: bool = False,
        typed: Mapping[str, DataFrame] | None = None,
    ):
        self._raw = models.raw
        for name, df in (typed or {}).items():
            models = models.with_table(name, df)
        self._spark = spark
        self._folder = folder
        self._models = models
        self._hard_deletes = hard_deletes

    def read(self, model: str) -> DataFrame:
        match MATERIALIZATIONS[model]:
            case "view":
                return STAGING_VIEWS[model](self._models)
            case "incremental":
                return self._daily_ads().read()
            case "snapshot":
                return self._snapshot().read()
            case _:
                return Table(self._spark, f"{self._folder}/{model}").read()

    def create_views(self) -> dict[str, DataFrame]:
        """Register every raw table and model of a built warehouse as a temp view with the same name."""
        views = {name: self._raw(name) for name in RAW_TABLES}
        views |= {model: self.read(model) for model in MATERIALIZATIONS}
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views

    def build(
        self, as_of: date, full_refresh: bool = False, run_time: datetime | None = None
    ) -> dict[str, DataFrame]:
        """Refresh the materialized models and return all relations, as :meth:`create_views` does.

        Each raw table is parsed once. Independent branches of the model DAG are built concurrently, and a failure
        in one does not stop the others. ``full_refresh`` also rebuilds the daily ad fact. The snapshot is taken at
        the current time, or once per ``run_time`` if given.
        """
        branches = {
            "customers": partial(self._build_customer_models, as_of, run_time),
            "ads": partial(self._build_ad_models, full_refresh),
            "traffic": lambda: rebuild(
                self._models.attribution, f"{self._folder}/fct_marketing_attribution"
            ),
        }
        gather_results(self._spark, branches)
        return self.create_views()

    def _build_customer_models(self, as_of: date, run_time: datetime | None) -> None:
        # Only the customers table feeds two models, so only its typed rows are temporarily materialized.
        with ScratchTable(self._models.typed_rows("raw_crm_customers")) as typed:
            models = self._models.with_table("raw_crm_customers", typed)
            snapshot_models = (
                replace(models, drop_deleted=True) if self._hard_deletes else models
            )
            tasks = {
                "dimension": partial(
                    rebuild,
                    models.customer_360(as_of),
                    f"{self._folder}/dim_customer_360",
                ),
                "snapshot": partial(
                    self._snapshot().merge,
                    snapshot_models.customers().dropna(subset="customer_id"),
                    run_time,
                ),
            }
            gather_results(self._spark, tasks)

    def _build_ad_models(self, full_refresh: bool) -> None:
        daily_fact = self._daily_ads()
        if full_refresh:
            daily_fact.rebuild(self._models.counted_ads)
        else:
            daily_fact.load(self._models.counted_ads, self._models.raw_ads)
        rebuild(ads.campaign_roi(daily_fact.read()), f"{self._folder}/fct_campaign_roi")

    def _daily_ads(self) -> AppendOnlyAdFact:
        return AppendOnlyAdFact(self._spark, f"{self._folder}/fct_ad_performance_daily")

    def _snapshot(self) -> Snapshot:
        path = f"{self._folder}/snap_crm_customers"
        return Snapshot(
            self._spark, path, "customer_id", close_deleted=self._hard_deletes
        )


def build_report(relations: dict[str, DataFrame]) -> DataFrame:
    """Return each model's materialization, row count (taken from the relation itself) and failed test count."""
    materializations = F.map_from_arrays(
        F.lit(list(MATERIALIZATIONS)), F.lit(list(MATERIALIZATIONS.values()))
    )
    report = _report(
        {model: relations[model] for model in MATERIALIZATIONS}, {}
    ).withColumnRenamed("relation", "model")
    return report.select(
        "model",
        materializations[F.col("model")].alias("materialization"),
        "row_count",
        "failed_tests",
    )


def health_report(relations: dict[str, DataFrame]) -> DataFrame:
    """Return row and failed test counts per raw table and model, plus selected metrics to compare between runs."""
    metrics = {
        "dim_customer_360": {
            "amount": F.col("lifetime_revenue"),
            "active_customers": (F.col("engagement_status") == "active").cast("int"),
        },
        "fct_ad_performance_daily": {"amount": F.col("cost")},
        "fct_campaign_roi": {"amount": F.col("total_spend")},
        "snap_crm_customers": {"open_versions": F.isnull("closed_by").cast("int")},
    }
    return _report(relations, metrics).withColumn(
        "amount", F.when(F.isnotnull("amount"), to_money("amount"))
    )


def _report(relations: dict[str, DataFrame], metrics: dict[str, Totals]) -> DataFrame:
    """Summarize each relation in one scan, shared with its tests if any. Count-only relations share one aggregation."""
    totals = {
        name: {"row_count": F.lit(1), **metrics.get(name, {})} for name in relations
    }
    test_results = run_data_tests(relations, totals=totals).withColumnRenamed(
        "model", "relation"
    )
    untested = [name for name in relations if not MART_TESTS.get(name)]
    count_only = union_with_label(
        {name: relations[name].select() for name in untested if name not in metrics},
        "relation",
    )
    counts = count_only.groupBy("relation").agg(F.count("*").alias("row_count"))
    # Aggregate these separately: the shared stage would sort the snapshot's versions in fewer, larger tasks.
    sums = (
        relations[name].agg(
            F.lit(name).alias("relation"),
            *(F.sum(exprs[metric]).alias(metric) for metric in exprs),
        )
        for name, exprs in totals.items()
        if name in untested and name in metrics
    )
    # An empty relation produces no group, but must still appear in the report.
    names_df = count_only.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(untested)).alias("relation")
    )

    def aggregate_metric(metric: str) -> Column:
        has_metric = F.col("relation").isin(
            [name for name, exprs in totals.items() if metric in exprs]
        )
        return F.when(has_metric, zero_if_null(F.max(metric))).alias(metric)

    row_count, *other_metrics = map(
        aggregate_metric,
        dict.fromkeys(metric for exprs in totals.values() for metric in exprs),
    )
    failed_tests = F.count_if(F.col("status") != "pass").alias("failed_tests")
    return (
        union_all([names_df, counts, *sums, test_results])
        .groupBy("relation")
        .agg(row_count, failed_tests, *other_metrics)
    )
