"""Top-k neighbour lists, updated iteratively by both graph construction and graph search.

Each row has a ``node``, its ``vector``, its ``neighbours`` and their ``scores`` in descending order, and the ``fresh``
neighbours added by the last step. Nodes are the distinct vectors, hash-partitioned into blocks of bounded size.
A node's id is ``slot * num_blocks + block``, so a task can locate a node without a lookup.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation, Window
from pyspark.sql import functions as F

from martloom.folders import ScratchTable
from martloom.llm.arrays import (
    to_list_array,
    changes,
    flatten_list_array,
    expand_ranges,
    runs,
)
from martloom.llm.scratch import materialize_to_scratch

PROPOSAL_SCHEMA = "node long, neighbours array<long>, scores array<double>"
_MIN_BLOCKS = 12


def filter_valid_vectors(df: DataFrame, dimensions: int | None = None) -> DataFrame:
    """Return ``vec_id`` and a double ``vector`` for rows whose ``embedding`` is finite, non-zero and has no nulls."""
    # Adding zero normalizes -0.0 to 0.0, so that equal vectors have the same hash.
    vector = F.transform("embedding", lambda x: x.cast("double") + 0.0)
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    if dimensions is not None:
        is_valid &= F.size("embedding") == dimensions
    return df.filter(is_valid).select("vec_id", vector.alias("vector"))


def compute_block_count(num_rows: int, rows_per_block: int) -> int:
    return max(-(-num_rows // rows_per_block), _MIN_BLOCKS)


def assign_node_ids(vectors: DataFrame, num_blocks: int) -> DataFrame:
    """Assign a ``node`` id to each distinct ``vector``."""
    bucketed = (
        vectors.select("vector")
        .distinct()
        .withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(num_blocks)))
    )
    slot = (
        F.row_number()
        .over(Window.partitionBy("block").orderBy(F.hash("vector"), "vector"))
        .cast("long")
        - 1
    )
    return bucketed.select((slot * num_blocks + F.col("block")).alias("node"), "vector")


def init_neighbour_lists(nodes: DataFrame, fresh: Column | None = None) -> DataFrame:
    empty_ids = F.array().cast("array<long>")
    columns = {"neighbours": empty_ids, "scores": F.array().cast("array<double>")}
    columns["fresh"] = empty_ids if fresh is None else fresh
    return nodes.select(
        "node", "vector", *(column.alias(name) for name, column in columns.items())
    )


def admission_threshold(k: int) -> Column:
    """Return the score a candidate must exceed to enter a top-``k`` list, or -inf if the list is not full."""
    return F.coalesce(F.get("scores", k - 1), F.lit(float("-inf"))).alias("to_beat")


def select_top_candidates(
    row_idx: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of each row's top ``k`` candidates, by row and rank, keeping only the first of any duplicates."""
    order = np.argsort(
        row_idx * (candidates.max(initial=0) + 1) + candidates, kind="stable"
    )
    order = order[changes(row_idx[order], candidates[order])]
    order = order[np.lexsort((-scores[order], row_idx[order]))]
    starts, ends = runs(row_idx[order])
    return order[expand_ranges(starts, np.minimum(ends - starts, k))[1]]


def build_proposals(
    nodes: np.ndarray, row_idx: np.ndarray, candidates: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Build one proposal row per node that has candidates. Candidates must be sorted by ``row_idx``."""
    lists = {"neighbours": candidates, "scores": scores.astype(np.float64)}
    table = pa.table(
        {
            "node": nodes,
            **{
                name: to_list_array(values, row_idx, len(nodes))
                for name, values in lists.items()
            },
        }
    )
    return table.take(row_idx[changes(row_idx)])


def merge_proposals(
    lists: DataFrame, proposals: DataFrame, k: int, num_blocks: int
) -> DataFrame:
    """Merge the proposals into the neighbour lists, keeping the top ``k`` per node."""

    def merge_block(current: pa.Table, updates: pa.Table) -> pa.Table:
        current = current.sort_by("node")
        (current_rows, current_ids), (update_rows, update_ids) = flatten_list_array(
            current["neighbours"]
        ), flatten_list_array(updates["neighbours"])
        row_idx = np.concatenate(
            [current_rows, (updates["node"].to_numpy() // num_blocks)[update_rows]]
        )
        candidates = np.concatenate([current_ids, update_ids])
        scores = np.concatenate(
            [flatten_list_array(table["scores"])[1] for table in (current, updates)]
        )
        top_idx = select_top_candidates(row_idx, candidates, scores, k)
        new_idx = top_idx[top_idx >= len(current_ids)]
        return pa.table(
            {
                "node": current["node"],
                "vector": current["vector"],
                "neighbours": to_list_array(
                    candidates[top_idx], row_idx[top_idx], len(current)
                ),
                "scores": to_list_array(
                    scores[top_idx], row_idx[top_idx], len(current)
                ),
                "fresh": to_list_array(
                    candidates[new_idx], row_idx[new_idx], len(current)
                ),
            }
        )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in lists.dtypes)
    return (
        group_by_block(lists, num_blocks)
        .cogroup(group_by_block(proposals, num_blocks))
        .applyInArrow(merge_block, schema)
    )


def group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    return df.withColumn("block", F.col("node") % num_blocks).groupBy("block")


def materialize_lists(lists: DataFrame, num_blocks: int) -> tuple[ScratchTable, int]:
    """Write the lists to at most ``num_blocks`` files. Return the table and the observed count of new neighbours."""
    observation = Observation()
    table = materialize_to_scratch(
        lists.coalesce(num_blocks).observe(
            observation, F.sum(F.size("fresh")).alias("fresh")
        )
    )
    return table, observation.get["fresh"] or 0
