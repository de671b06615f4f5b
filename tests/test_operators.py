"""Tests comparing the generic operators with brute-force results on skewed inputs."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martloom.folders import materialize_as_table
from martloom.operators import cooccurrence, ordered
from martloom.operators.components import connected_components
from martloom.operators.cooccurrence import frequent_pairs
from martloom.operators.joins import filter_by_keys, in_lanes, lookup_join
from martloom.operators.latest import latest_per_key
from martloom.operators.markov import absorption_probabilities
from tests.brute_force import cluster_roots
from tests.support import assert_same_rows, get_final_plan, rows


def test_latest_per_key_deduplicates_before_shuffle(spark):
    changes = [
        ("a", 1, 9),
        ("a", 2, 1),
        ("a", 2, 3),
        ("a", None, 99),
        (None, 1, 1),
        (None, 1, 2),
        ("b", None, None),
    ]
    changes_df = spark.createDataFrame(changes, "key string, time int, place int")
    latest_df = latest_per_key(changes_df, ["key"], ["time", "place"])
    assert rows(latest_df) == [(None, 1, 2), ("a", 2, 3), ("b", None, None)]
    assert "Partial" in get_final_plan(latest_df).split("Exchange")[1]


@pytest.fixture
def events(spark):
    """Return out-of-order events with a hot key (60% of rows), null keys (20%) and some null labels."""
    return spark.range(40_000).selectExpr(
        "CASE WHEN id % 5 < 3 THEN 'hot' WHEN id % 5 = 3 THEN string(id % 97) END AS key",
        "id * 7919 % 40009 AS time",
        "id % 11 AS amount",
        "nullif(id % 3, 0) AS label",
    )


def test_sliced_windows_match_native_window_functions(events, many_partitions):
    sliced_df = ordered.with_window_columns(
        events,
        ["key"],
        ["time"],
        place=ordered.row_number_in_group(),
        size=ordered.group_size(),
        so_far=ordered.running_sum("amount"),
        before=ordered.lag_value("label"),
        after=ordered.lead_value("label"),
    )
    window_spec = Window.partitionBy("key").orderBy("time")
    expected_columns = {
        "place": F.row_number().over(window_spec).cast("bigint"),
        "size": F.count("*").over(Window.partitionBy("key")),
        "so_far": F.sum("amount").over(window_spec),
        "before": F.lag("label").over(window_spec),
        "after": F.lead("label").over(window_spec),
    }
    assert_same_rows(sliced_df, events.withColumns(expected_columns))


def test_row_numbering_distributes_hot_key_across_tasks(events, many_partitions):
    numbered_df = ordered.with_window_columns(
        events, ["key"], ["time"], place=ordered.row_number_in_group()
    )
    rows_with_task = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    rows_per_task = Counter(row.task for row in rows_with_task if row.key == "hot")
    assert max(rows_per_task.values()) < 0.7 * rows_per_task.total()


def test_lookup_join_against_aggregate_splits_skewed_partition(spark, visible_skew):
    facts_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 < 9, 0, id) AS key"
    )
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined_df)
    assert Counter(row["count"] for row in joined_df.collect()) == {
        18_000: 18_000,
        1: 2_000,
    }


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            spark.sql("SELECT 1 AS key"), spark.sql("SELECT 1L AS key"), ["key"]
        )


@pytest.mark.parametrize(
    "limit_bytes, join", [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_filter_by_keys_broadcasts_only_within_size_limit(spark, limit_bytes, join):
    source_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, value int"
    )
    filtered_df = filter_by_keys(
        source_df,
        spark.createDataFrame([("a",), ("a",), (None,), ("z",)], "key string"),
        limit_bytes,
    )
    assert rows(filtered_df) == [(None, 4), ("a", 1), ("a", 2)]
    assert join in get_final_plan(filtered_df)


def test_connected_components_handles_long_chain_hub_and_cycles(spark, many_partitions):
    chain = [f"n{i:03d}" for i in random.Random(3).sample(range(1000), 300)]
    edges = [
        *pairwise(chain),
        *(("hub", f"é{spoke}") for spoke in range(400)),
        ("x", "x"),
        ("y", "z"),
        ("z", "y"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one string, other string")
    )
    assert rows(components_df) == sorted(
        (node, root) for node, root in cluster_roots(edges).items() if node != root
    )


def test_components_merge_when_no_partitions_are_coalesced(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    edges = [(f"z{i}", f"{prefix}{i}") for prefix in "ab" for i in range(200)]
    components_df = connected_components(
        spark.createDataFrame(edges, "one string, other string")
    )
    assert rows(components_df) == sorted(
        (f"{prefix}{i}", f"a{i}") for prefix in "bz" for i in range(200)
    )


@pytest.mark.parametrize("least_shared", [1, 3])
def test_frequent_pairs_with_mixed_basket_sizes(spark, least_shared):
    rng = random.Random(4)
    items = [f"p{i:02d}" for i in range(40)]
    sizes = [40, 35, 30, 12, 9, 1, *rng.choices(range(2, 6), k=60)]
    baskets = [sorted(rng.sample(items, size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    basket_items = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]

    pairs_df = frequent_pairs(
        spark.createDataFrame(basket_items, "basket string, item string"),
        least_shared,
        tile_items=4,
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= least_shared
    ]
    assert rows(pairs_df) == sorted(expected)


def test_oversized_basket_is_not_expanded_into_pairs(spark):
    """All 60,000 items are frequent, so expanding the oversized basket would produce 1.8 billion pairs."""
    baskets_expr = "array(-1, id DIV 2 * 2, id DIV 2 * 2 + 1)"
    basket_items_df = spark.range(60_000).selectExpr(
        f"explode({baskets_expr}) AS basket", "id AS item"
    )
    pairs_df = frequent_pairs(basket_items_df, 3)
    assert rows(
        pairs_df.groupBy(F.expr("item_b - item_a"), "baskets_both").count()
    ) == [(1, 3, 30_000)]


def test_small_baskets_are_shuffled_only_for_aggregation(spark, monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    basket_items_df = spark.range(20_000).selectExpr(
        "id DIV 2 AS basket", "id % 10 AS item"
    )
    plans = []

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize_as_table(df)

    monkeypatch.setattr(cooccurrence, "materialize_as_table", materialize_spy)
    pairs_df = materialize_spy(frequent_pairs(basket_items_df, 3))
    assert rows(pairs_df) == [
        (item, item + 1, 2000, 2000, 2000) for item in range(0, 10, 2)
    ]
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", "".join(plans))
    # Expected shuffles: count items, rank each item's large baskets, size baskets, collect their items, count pairs.
    assert Counter(shuffle_keys) == {"item": 2, "basket": 2, "_groupingexpression": 1}


TRANSITIONS_SCHEMA = "state string, next_state string, steps bigint, wins bigint"


def test_absorption_probabilities_match_direct_solution(spark):
    states = "abcd"
    transition_counts = np.array(
        [[50, 1, 1, 0], [1, 0, 0, 0], [0, 1, 0, 1], [0, 0, 0, 7]]
    )
    exit_counts = np.array([100, 200, 100, 3])
    wins = np.array([10, 150, 0, 0])
    transitions = [
        (states[i], states[j], int(count), 0)
        for (i, j), count in np.ndenumerate(transition_counts)
        if count
    ]
    transitions += [
        (state, None, int(num_exits), int(num_wins))
        for state, num_exits, num_wins in zip(states, exit_counts, wins)
    ]

    def solve_directly(removed_state: str | None) -> np.ndarray:
        weights = np.array([state != removed_state for state in states]) / (
            transition_counts.sum(axis=1) + exit_counts
        )
        return np.linalg.solve(
            np.eye(4) - transition_counts * weights[:, None], wins * weights
        )

    transitions_df = spark.createDataFrame(transitions, TRANSITIONS_SCHEMA)
    probabilities = dict(
        absorption_probabilities(transitions_df, [None, "b"]).collect()
    )
    np.testing.assert_allclose(
        [probabilities[state] for state in states],
        np.c_[solve_directly(None), solve_directly("b")],
        atol=1e-13,
    )
    assert probabilities["d"] == [0, 0]


def test_absorption_probabilities_converge_on_slowly_absorbing_cycle(spark):
    transitions = [
        ("a", "b", 20_000, 0),
        ("b", "a", 19_999, 0),
        ("a", None, 3, 0),
        ("b", None, 1, 1),
    ]
    probabilities = dict(
        absorption_probabilities(
            spark.createDataFrame(transitions, TRANSITIONS_SCHEMA)
        ).collect()
    )
    expected = np.linalg.solve([[20_003, -20_000], [-19_999, 20_000]], [0, 1])
    np.testing.assert_allclose(
        [probabilities["a"][0], probabilities["b"][0]], expected, atol=1e-10
    )


def test_large_markov_chain_matches_direct_solution(spark, many_partitions):
    # The transition matrix is circulant, so the linear system can be solved directly with an FFT.
    num_states = 10_000
    jump_counts = {1: 3, 7: 2, 4_321: 1, 9_950: 2}
    exit_count = 6
    wins = np.random.default_rng(0).integers(exit_count + 1, size=num_states)
    transitions = [
        (str(state), str((state + jump) % num_states), n, 0)
        for state in range(num_states)
        for jump, n in jump_counts.items()
    ]
    transitions += [
        (str(state), None, exit_count, int(wins[state])) for state in range(num_states)
    ]
    coeffs = np.zeros(num_states)
    coeffs[0], coeffs[[-jump for jump in jump_counts]] = sum(
        jump_counts.values()
    ) + exit_count, [-n for n in jump_counts.values()]
    probabilities = dict(
        absorption_probabilities(
            spark.createDataFrame(transitions, TRANSITIONS_SCHEMA)
        ).collect()
    )
    expected = np.fft.ifft(np.fft.fft(wins) / np.fft.fft(coeffs)).real
    np.testing.assert_allclose(
        [probabilities[str(state)][0] for state in range(num_states)],
        expected,
        atol=1e-12,
    )


def test_salting_distributes_hot_key_and_preserves_join_result(spark):
    left_df = spark.range(330).selectExpr(
        "if(id < 300, 0, nullif(id % 10, 0)) AS key", "id AS one"
    )
    right_df = spark.range(105).selectExpr("greatest(id - 99, 0) AS key", "id AS other")
    with in_lanes(left_df, right_df, ["key"], pairs_per_lane=3_000) as (
        salted_df,
        replicated_df,
    ):
        joined_df = salted_df.join(replicated_df, ["key", "lane"], "left")
        assert_same_rows(joined_df.drop("lane"), left_df.join(right_df, "key", "left"))
        assert max(Counter(rows(joined_df, "key", "lane")).values()) <= 6_000
