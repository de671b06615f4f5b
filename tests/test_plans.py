"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest

from martloom.cli import discover_jobs
from martloom.feeds import MESSAGE_SCHEMA
from martloom.models.consumption import load_checksums, unconsumed_filter
from martloom.models.graph import Models
from martloom.sinks.message_log import MessageLog
from martloom.sources.tables import read_table
from tests.support import get_final_plan, make_raw_rows, write_tables


@pytest.fixture
def plan_of(spark, tiny_dir, settings):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    return (
        lambda name: discover_jobs()[name](spark, tiny_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "name, parses, shuffles",
    [
        ("stg_ga_sessions", 1, 0),
        ("stg_ecom_orders", 1, 1),
        ("unified_ad_performance", 2, 0),
        ("attribution_latest_extract", 1, 1),
        ("customer_order_summary", 2, 5),
    ],
)
def test_plan_parses_each_payload_once_with_expected_shuffle_count(
    plan_of, name, parses, shuffles
):
    plan = plan_of(name)
    assert plan.count("from_json(") + plan.count(".parseJson(") == parses
    assert plan.count("Exchange ") == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["source_freshness", "landing_offset_audit"])
def test_audit_jobs_prune_payload_columns(plan_of, name):
    assert "_value" not in plan_of(name)


def test_incremental_run_skips_consumed_days_with_predicate_pushdown(
    spark, tiny_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    models = Models.over(spark, tiny_dir)
    checksums = load_checksums(models.raw_ads)
    changed_day = sorted(checksums)[-2]
    unconsumed_df = models.ad_reports().filter(
        unconsumed_filter(checksums, checksums | {changed_day: "fewer rows"})
    )
    assert (
        get_final_plan(unconsumed_df).count(
            f"GreaterThanOrEqual(loaded_at,{changed_day}"
        )
        == 2
    )


def test_small_and_large_inputs_get_the_same_plan(spark, data_root):
    def get_plan_operators(scale: str) -> list[str]:
        plan = (
            discover_jobs()["stg_ecom_orders"](spark, f"{data_root}/{scale}")
            ._jdf.queryExecution()
            .executedPlan()
        )
        return [line.lstrip("+-: ").split()[0] for line in plan.toString().splitlines()]

    assert get_plan_operators("sf0.001") == get_plan_operators("sf0.1")


def test_landing_shuffles_each_payload_once(spark, tiny_dir, tmp_path):
    log = MessageLog(spark, str(tmp_path), MESSAGE_SCHEMA, "target", ["all"])
    messages_df = read_table(spark, tiny_dir, "topic_messages").selectExpr(
        "'all' AS target", "*"
    )
    for _ in range(2):
        with log.unseen(messages_df) as new_messages_df:
            assert (
                new_messages_df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .count("Exchange ")
                == 1
            )
            log.append(new_messages_df)


@pytest.mark.parametrize("shared_email", ["guest@shop.example", None])
def test_shared_customer_email_triggers_skew_join(
    spark, tmp_path, visible_skew, shared_email
):
    customers = [
        {"customer_id": n, "email": shared_email if n % 10 else f"{n}@shop.example"}
        for n in range(20_000)
    ]
    order = {
        "order_id": 1,
        "customer_email": "guest@shop.example",
        "status": "completed",
    }
    data_dir = write_tables(
        tmp_path,
        raw_crm_customers=make_raw_rows("raw_crm_customers", *customers),
        raw_crm_campaign_responses=make_raw_rows(
            "raw_crm_campaign_responses", {"customer_id": 1}
        ),
        raw_ecom_orders=make_raw_rows("raw_ecom_orders", order),
    )
    assert "SortMergeJoin(skew=true) [lower(email" in get_final_plan(
        discover_jobs()["customer_scores"](spark, data_dir)
    )
