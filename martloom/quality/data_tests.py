"""Declarative column tests, and a runner that evaluates all tests of a model in a single pass."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions.arithmetic import zero_if_null
from martloom.functions.labels import (
    MAX_HEALTH_SCORE,
    ENGAGEMENT_STATUSES,
    PERFORMANCE_TIERS,
    VALUE_TIERS,
    first_matching_label,
)
from martloom.models.staging import PLATFORMS
from martloom.operators.joins import union_with_label, union_all

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NotNull:
    column: str
    name: ClassVar[str] = "not_null"

    def violated(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    column: str
    values: Sequence[str]
    name: ClassVar[str] = "accepted_values"

    def violated(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Between:
    """Range check with inclusive bounds. A bound of None leaves that side unbounded."""

    column: str
    lowest: float | None = None
    highest: float | None = None
    name: ClassVar[str] = "between"

    def violated(self) -> Column:
        return (F.col(self.column) < F.lit(self.lowest)) | (
            F.col(self.column) > F.lit(self.highest)
        )


@dataclass(frozen=True)
class Unique:
    """Uniqueness check that counts one failure per duplicated non-null value."""

    column: str
    name: ClassVar[str] = "unique"


RowTest = NotNull | AcceptedValues | Between
DataTest = RowTest | Unique
# Row-level expressions to sum over all rows, keyed by output column name.
Totals = Mapping[str, Column]

MART_TESTS: Mapping[str, Sequence[DataTest]] = {
    "dim_customer_360": (
        NotNull("customer_id"),
        Unique("customer_id"),
        AcceptedValues("value_tier", VALUE_TIERS),
        AcceptedValues("engagement_status", ENGAGEMENT_STATUSES),
        Between("customer_health_score", 0, MAX_HEALTH_SCORE),
    ),
    "fct_ad_performance_daily": (
        AcceptedValues("platform", PLATFORMS),
        Between("impressions", 0),
    ),
    "fct_marketing_attribution": (NotNull("session_date"),),
    "fct_campaign_roi": (
        NotNull("campaign_name"),
        AcceptedValues("performance_tier", PERFORMANCE_TIERS),
    ),
}


def run_data_tests(
    models: Mapping[str, DataFrame],
    tests: Mapping[str, Sequence[DataTest]] = MART_TESTS,
    totals: Mapping[str, Totals] | None = None,
) -> DataFrame:
    """Return one row per test with its ``failures`` count and ``status``.

    Failures are reported and never abort the run. A test that cannot be evaluated, e.g. because its column
    does not exist, gets the status ``error``. A model's ``totals`` are summed in the same pass as its tests
    and returned as extra columns on that pass's result rows.
    """
    results_by_model = {
        name: _run_model_tests(models[name], model_tests, (totals or {}).get(name, {}))
        for name, model_tests in tests.items()
        if model_tests
    }
    results = union_with_label(results_by_model, "model")
    failures = F.col("failures")
    return results.withColumn(
        "status",
        first_matching_label(
            [("pass", failures == 0), ("fail", failures > 0)], "error"
        ),
    )


def _run_model_tests(
    model: DataFrame, tests: Sequence[DataTest], totals: Totals
) -> DataFrame:
    runnable_tests = [test for test in tests if _is_runnable(model, test)]
    row_tests = [test for test in runnable_tests if not isinstance(test, Unique)]
    first_unique_test, *other_unique_tests = [
        test for test in runnable_tests if isinstance(test, Unique)
    ] or [None]
    error_results = [
        _result_struct(test, F.lit(None))
        for test in tests
        if test not in runnable_tests
    ]
    results = [
        _run_single_pass(model, row_tests, first_unique_test, error_results, totals)
    ]
    return union_all(
        results
        + [
            _run_single_pass(model, [], unique_test, [], {})
            for unique_test in other_unique_tests
        ]
    )


def _run_single_pass(
    model: DataFrame,
    row_tests: Sequence[RowTest],
    unique_test: Unique | None,
    error_results: list[Column],
    totals: Totals,
) -> DataFrame:
    """Evaluate the tests in one scan, reusing the uniqueness test's aggregation to count row-level failures."""
    group_counts = model.groupBy(*([unique_test.column] if unique_test else [])).agg(
        F.count("*").alias("_rows"),
        *(
            F.count_if(test.violated()).alias(f"_failures_{index}")
            for index, test in enumerate(row_tests)
        ),
        *(F.sum(value).alias(f"_total_{name}") for name, value in totals.items()),
    )
    results = [
        _result_struct(test, zero_if_null(F.sum(f"_failures_{index}")))
        for index, test in enumerate(row_tests)
    ]
    if unique_test:
        results.append(
            _result_struct(
                unique_test,
                F.count_if(
                    F.col(unique_test.column).isNotNull() & (F.col("_rows") > 1)
                ),
            )
        )
    total_exprs = (F.sum(f"_total_{name}").alias(name) for name in totals)
    return group_counts.agg(
        F.array(*results, *error_results).alias("results"), *total_exprs
    ).select(F.inline("results"), *totals)


def _result_struct(test: DataTest, failures: Column) -> Column:
    return F.struct(
        F.lit(test.column).alias("column_name"),
        F.lit(test.name).alias("test"),
        failures.cast("bigint").alias("failures"),
    )


def _is_runnable(model: DataFrame, test: DataTest) -> bool:
    try:
        model.select(test.column if isinstance(test, Unique) else test.violated())
    except AnalysisException as error:
        log.error("The test %s cannot run: %s", test, error.getCondition())
        return False
    return True
