"""Tests that typed tables are drop-in replacements for raw tables."""

import pytest
from martloom.plans.customers import campaign_engagement
from martloom.plans.landing import raw_landing_stream, raw_table_compaction
from martloom.plans.staging import stg_ecom_orders, stg_fb_ads, stream_typed_tables
from martloom.plans.streams import stream_daily_revenue
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    append_input_file,
    assert_same_rows,
    get_parquet_mtimes,
    get_final_plan,
    make_raw_rows,
    rows,
    write_tables,
)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> tuple[str, str]:
    """Build typed tables incrementally from two raw batches and return the raw and typed directories."""
    raw_dir = tmp_path_factory.mktemp("raw")
    output_dir = tmp_path_factory.mktemp("output")
    tables = generate_edge_case_tables(seed=2)
    write_tables(
        raw_dir, **{name: table_rows[:200] for name, table_rows in tables.items()}
    )
    stream_typed_tables(spark, str(raw_dir), output_dir=str(output_dir))
    initial_mtimes = get_parquet_mtimes(output_dir)

    for name, table_rows in tables.items():
        append_input_file(raw_dir, name, table_rows[200:])
    stream_typed_tables(spark, str(raw_dir), output_dir=str(output_dir))
    assert initial_mtimes.items() < get_parquet_mtimes(output_dir).items()
    return str(raw_dir), f"{output_dir}/typed"


def test_typed_tables_support_column_pruning_and_predicate_pushdown(spark, folders):
    plan = get_final_plan(
        campaign_engagement(spark, folders[1])
        .filter("customer_id = 'c1'")
        .select("customer_id")
    )
    assert "from_json" not in plan
    assert "EqualTo(customer_id,c1)], ReadSchema: struct<customer_id:string>" in plan


def test_builds_typed_tables_from_landed_raw_zone(spark, tiny_dir, tmp_path):
    raw_landing_stream(spark, tiny_dir, output_dir=str(tmp_path))
    stream_typed_tables(spark, f"{tmp_path}/landing/raw", output_dir=str(tmp_path))
    orders = stg_ecom_orders(spark, f"{tmp_path}/typed").toArrow()
    assert orders.num_rows > 0
    assert_same_rows(orders, stg_ecom_orders(spark, f"{tmp_path}/landing/raw"))


def test_streams_over_compacted_tables_resume_after_recompaction(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path)
    for offset in range(2):
        order = {"order_id": offset, "order_date": "2024-01-01", "status": "completed"}
        append_input_file(
            tmp_path / "in",
            "raw_ecom_orders",
            make_raw_rows("raw_ecom_orders", order, first_offset=offset),
        )
        append_input_file(
            tmp_path / "in",
            "raw_fb_ads",
            make_raw_rows("raw_fb_ads", {"clicks": offset}, first_offset=offset) * 2,
        )
        raw_table_compaction(spark, data_dir, output_dir=output_dir)
        stream_typed_tables(spark, f"{output_dir}/compacted", output_dir=output_dir)
        revenue_df = stream_daily_revenue(
            spark, f"{output_dir}/typed", output_dir=output_dir
        )
    assert rows(stg_fb_ads(spark, f"{output_dir}/typed"), "clicks") == [(0,), (1,)]
    assert rows(revenue_df, "order_count") == [(2,)]
