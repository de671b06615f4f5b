"""Exact co-occurrence counts for frequent item pairs, without enumerating every pair in very large baskets.

A basket of a million items yields half a trillion pairs, nearly all of which occur nowhere else. Prefix
filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006) prunes them.
If a pair shares *k* baskets, the smallest of those is not among the *k - 1* largest baskets of either
item. Each item's *k - 1* largest baskets can therefore be excluded from candidate generation and checked
afterwards for the candidate pairs only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.folders import materialize_as_table
from martloom.operators.joins import lookup_join
from martloom.operators.latest import top_per_key

# Baskets above this size are eligible for prefix filtering and are split into tiles of about this size for pairing.
TILE_ITEMS = 128


def basket_sizes(basket_items: DataFrame) -> DataFrame:
    """Return the number of items in each basket as ``size``."""
    return basket_items.groupBy("basket").agg(F.count("*").alias("size"))


def frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    tile_items: int = TILE_ITEMS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return all pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets.

    ``basket_items`` must contain distinct, non-null ``(basket, item)`` rows and is scanned several times. Pass
    ``sizes`` to reuse a precomputed :func:`basket_sizes` result. The output includes the co-occurrence count in
    ``baskets_both`` and each item's basket count in ``baskets_a`` and ``baskets_b``.
    """
    if min_support < 1:
        raise ValueError("least_shared must be at least 1.")
    sizes = basket_sizes(basket_items) if sizes is None else sizes
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    # Materialize the lookup tables so the planner knows their size and can broadcast small ones to avoid a shuffle.
    frequent_items = materialize_as_table(
        item_counts.filter(F.col("baskets") >= min_support)
    )
    large_baskets = materialize_as_table(sizes.filter(F.col("size") > tile_items))
    small_basket_items = lookup_join(
        lookup_join(basket_items, large_baskets, ["basket"], "left_anti"),
        frequent_items,
        ["item"],
        "left_semi",
    )
    large_basket_items = materialize_as_table(
        lookup_join(
            lookup_join(basket_items, large_baskets, ["basket"], "inner"),
            frequent_items,
            ["item"],
            "left_semi",
        )
    )
    largest_per_item = top_per_key(
        large_basket_items, ["item"], ["size", "basket"], min_support - 1
    )
    exclusions = materialize_as_table(
        largest_per_item.groupBy("item").agg(F.collect_list("basket").alias("sat_out"))
    )

    prefix_items = _with_excluded_baskets(large_basket_items, exclusions).filter(
        ~F.array_contains("sat_out", F.col("basket"))
    )
    pairs = _count_pairs(small_basket_items, prefix_items, tile_items)
    for side in "ab":
        pairs = _with_excluded_baskets(pairs, exclusions, f"_{side}")
    candidates = pairs.filter(
        F.col("counted") + F.size(F.array_union("sat_out_a", "sat_out_b"))
        >= min_support
    )
    pair_counts = _add_excluded_baskets(
        materialize_as_table(candidates), large_basket_items
    )
    result = pair_counts.filter(F.col("baskets_both") >= min_support)
    for side in "ab":
        result = lookup_join(
            result,
            frequent_items.toDF(f"item_{side}", f"baskets_{side}"),
            [f"item_{side}"],
        )
    return result.select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b")


def _with_excluded_baskets(
    rows: DataFrame, exclusions: DataFrame, suffix: str = ""
) -> DataFrame:
    """Add ``sat_out``, the baskets excluded for each row's ``item``. ``suffix`` is appended to both column names."""
    item_column = f"item{suffix}"
    excluded_column = f"sat_out{suffix}"
    return lookup_join(
        rows, exclusions.toDF(item_column, excluded_column), [item_column]
    ).withColumn(excluded_column, F.coalesce(excluded_column, F.array()))


def _count_pairs(
    small_basket_items: DataFrame, large_basket_items: DataFrame, tile_items: int
) -> DataFrame:
    """Count the baskets in which each item pair co-occurs.

    A small basket's pairs are generated in the task that aggregates it. Large baskets are tiled across tasks.
    """
    items = F.collect_list("item").alias("items")
    untiled = (
        small_basket_items.groupBy("basket")
        .agg(items)
        .selectExpr("items", "items AS other_items", "true AS same_tile")
    )
    tile_id = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / tile_items))
    tiles = large_basket_items.groupBy("basket", tile_id.alias("tile")).agg(items)
    left_tiles = tiles.select(
        "basket",
        "tile",
        "items",
        F.explode(F.sequence(F.lit(0).cast("long"), "tile")).alias("other"),
    )
    right_tiles = tiles.select(
        "basket", F.col("tile").alias("other"), F.col("items").alias("other_items")
    )
    tile_pairs = left_tiles.join(right_tiles.hint("merge"), ["basket", "other"])
    return (
        untiled.unionByName(
            tile_pairs.selectExpr("items", "other_items", "tile = other AS same_tile")
        )
        .select("same_tile", "other_items", F.explode("items").alias("one"))
        .select("same_tile", "one", F.explode("other_items").alias("two"))
        .filter("NOT same_tile OR one < two")
        .groupBy(
            F.least("one", "two").alias("item_a"),
            F.greatest("one", "two").alias("item_b"),
        )
        .agg(F.count("*").alias("counted"))
    )


def _add_excluded_baskets(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Add excluded baskets that contain both items to each pair's count. ``pairs`` is scanned twice."""
    lookup_keys = F.expr(
        "concat(transform(sat_out_a, basket -> named_struct('basket', basket, 'item', item_b)), "
        "transform(array_except(sat_out_b, sat_out_a), basket -> named_struct('basket', basket, 'item', item_a)))"
    )
    pair_columns = ["item_a", "item_b", "counted"]
    basket_lookup = basket_items.withColumn("found", F.lit(1))
    joined = lookup_join(
        pairs.select(*pair_columns, F.inline(lookup_keys)),
        basket_lookup,
        ["basket", "item"],
    )
    pair_counts = joined.groupBy(*pair_columns).agg(
        (F.col("counted") + F.count("found")).alias("baskets_both")
    )
    fully_counted = pairs.filter(F.size(lookup_keys) == 0).select(
        *pair_columns, F.col("counted").alias("baskets_both")
    )
    return pair_counts.unionByName(fully_counted).drop("counted")
