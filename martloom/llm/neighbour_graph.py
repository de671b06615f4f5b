"""Build an approximate nearest-neighbour graph under the inner product, using NN-descent.

Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures" (2011):
a neighbour of a neighbour is likely to be a neighbour. A node's *candidate group* is its neighbours plus a sample
of its reverse neighbours. Each pass joins the groups with their members' vectors, scores the pairs within each
group, and merges the candidates that beat a member's worst neighbour into its neighbour list.
Group size is bounded regardless of a node's in-degree, and a vector is shuffled to a block once per pass.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.arrays import (
    to_matrix,
    changes,
    flatten_list_array,
    expand_ranges,
    runs,
)
from martloom.llm.neighbour_lists import (
    PROPOSAL_SCHEMA,
    assign_node_ids,
    build_proposals,
    select_top_candidates,
    compute_block_count,
    init_neighbour_lists,
    merge_proposals,
    admission_threshold,
    materialize_lists,
    filter_valid_vectors,
)
from martloom.llm.scratch import materialize_to_scratch
from martloom.operators.joins import lookup_join

DEGREE = 32
MAX_PASSES = 6
BLOCK_NODES = 4096
# NN-descent has converged when a pass replaces less than this fraction of all neighbours.
_CONVERGENCE_THRESHOLD = 0.02
# The first pass has no neighbours yet, so it assigns every node to two random groups of about this size.
_RANDOM_GROUP_SIZE = 256
# Random links let a search leave a cluster whose members are all each other's nearest neighbours.
_RANDOM_LINKS = 4
_SCORE_BATCH_SIZE = 2**19


class NeighbourGraph(NamedTuple):
    # One row per distinct vector: ``node``, ``vector`` and the ``links`` that a search follows.
    nodes: DataFrame
    # Maps the ``vec_id`` of each indexed row to its ``node``.
    members: DataFrame
    blocks: int
    dimensions: int
    most_links: int


def build_graph(
    embeddings: DataFrame,
    degree: int = DEGREE,
    max_passes: int = MAX_PASSES,
    block_size: int = BLOCK_NODES,
) -> NeighbourGraph:
    """Build a neighbour graph over all rows with a valid ``vec_id`` and ``embedding``.

    Rows with a null id are skipped, as are vectors that are null or zero, contain null or non-finite values, or
    differ from the most common dimension. Identical vectors share a node, and duplicate rows count once. A task
    holds at most ``2 * degree * block_size`` vectors, so lower ``block_size`` for high-dimensional embeddings.
    """
    if degree < 1:
        raise ValueError("degree must be at least 1.")
    max_abs = F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    by_dimension = filter_valid_vectors(embeddings).groupBy(
        F.size("vector").alias("dimensions")
    )
    most_common = (
        by_dimension.agg(F.count("*").alias("n"), max_abs)
        .orderBy(F.desc("n"), "dimensions")
        .first()
    )
    dimensions, num_rows, scale = most_common or (0, 0, 1.0)
    vectors = filter_valid_vectors(embeddings, dimensions)
    num_blocks = compute_block_count(num_rows, block_size)

    with materialize_to_scratch(
        assign_node_ids(vectors, num_blocks).coalesce(num_blocks)
    ) as nodes:
        num_nodes = nodes.count()
        # Single precision is enough to choose links, and halves the shuffle size of each pass.
        scaled = nodes.withColumn(
            "vector", F.transform("vector", lambda x: (x / scale).cast("float"))
        )
        table, num_updates = materialize_lists(
            _refine_neighbours(
                init_neighbour_lists(scaled),
                _assign_random_groups(nodes, num_nodes),
                degree,
                num_blocks,
            ),
            num_blocks,
        )
        for pass_idx in range(max_passes):
            if num_updates <= _CONVERGENCE_THRESHOLD * num_nodes * degree:
                break
            with table as lists:
                table, num_updates = materialize_lists(
                    _refine_neighbours(
                        lists,
                        _assign_candidate_groups(lists, degree, pass_idx),
                        degree,
                        num_blocks,
                    ),
                    num_blocks,
                )
        with table as lists:
            linked = materialize_to_scratch(
                nodes.join(
                    _build_adjacency_lists(lists, degree, num_nodes), "node"
                ).coalesce(num_blocks)
            ).rows
    members = lookup_join(
        vectors, linked.select("vector", "node"), ["vector"], "inner"
    ).select("vec_id", "node")
    return NeighbourGraph(
        linked, members, num_blocks, dimensions, 2 * degree + _RANDOM_LINKS
    )


def _encode_membership(group_id: Column, is_new: Column) -> Column:
    """Pack a group id and a new-member flag (the lowest bit) into one integer column, ``seat``."""
    return (group_id * 2 + is_new.cast("long")).alias("seat")


def _assign_random_groups(nodes: DataFrame, num_nodes: int) -> DataFrame:
    num_groups = max(num_nodes // _RANDOM_GROUP_SIZE, 1)
    groups = [
        F.pmod(F.xxhash64("node", F.lit(i)), F.lit(num_groups)) + i * num_groups
        for i in range(2)
    ]
    return nodes.select(
        "node",
        F.explode(
            F.array(*(_encode_membership(group, F.lit(True)) for group in groups))
        ).alias("seat"),
    )


def _assign_candidate_groups(lists: DataFrame, degree: int, seed: int) -> DataFrame:
    """Return the encoded membership (``seat``) of each ``node`` in each of its candidate groups."""
    edges = lists.select("node", "fresh", F.explode("neighbours").alias("neighbour"))
    edges = edges.withColumn("fresh", F.array_contains("fresh", F.col("neighbour")))
    sampled = _limit_edges_per_neighbour(
        edges, degree, F.hash("node", "neighbour", F.lit(seed))
    )
    forward = edges.select(
        F.col("neighbour").alias("node"),
        _encode_membership(F.col("node"), F.col("fresh")),
    )
    return forward.unionByName(
        sampled.select("node", _encode_membership(F.col("neighbour"), F.col("fresh")))
    )


def _limit_edges_per_neighbour(
    edges: DataFrame, limit: int, order_by: Column
) -> DataFrame:
    """Keep up to ``limit`` edges per neighbour. Spark also applies the limit before the shuffle, avoiding hub skew."""
    rank = F.row_number().over(
        Window.partitionBy("neighbour").orderBy(order_by, "node")
    )
    return edges.withColumn("rank", rank).filter(F.col("rank") <= limit)


def _refine_neighbours(
    lists: DataFrame, memberships: DataFrame, degree: int, num_blocks: int
) -> DataFrame:
    grouped = memberships.repartition("node").groupBy(
        "node", (F.shiftright("seat", 1) % num_blocks).alias("block")
    )
    node_vectors = lists.select("node", "vector", admission_threshold(degree))
    members = grouped.agg(F.collect_list("seat").alias("seats")).join(
        node_vectors, "node"
    )

    def score_block(block: pa.Table) -> pa.Table:
        return _score_candidate_pairs(block.sort_by("node"), degree)

    return merge_proposals(
        lists,
        members.groupBy("block").applyInArrow(score_block, PROPOSAL_SCHEMA),
        degree,
        num_blocks,
    )


def _score_candidate_pairs(block: pa.Table, degree: int) -> pa.Table:
    """Score the pairs within each candidate group in which at least one member is new to the group."""
    vectors = to_matrix(block["vector"])
    nodes = block["node"].to_numpy()
    thresholds = block["to_beat"].to_numpy().astype(np.float32)
    members, is_new = _build_member_matrix(*flatten_list_array(block["seats"]))
    width = members.shape[1]

    def merge_top_k(results: list[tuple]) -> tuple:
        columns = [np.concatenate(column) for column in zip(*results)]
        top_idx = select_top_candidates(*columns, degree)
        return tuple(column[top_idx] for column in columns)

    results, batch_size = [], max(_SCORE_BATCH_SIZE // width**2, 1)
    for start in range(0, len(members), batch_size):
        batch = members[start : start + batch_size]
        batch_is_new = is_new[start : start + batch_size]
        is_valid = batch >= 0
        batch_vectors = vectors[batch]
        scores = batch_vectors @ np.ascontiguousarray(batch_vectors.transpose(0, 2, 1))
        new_pairs = (
            (batch_is_new[:, :, None] | batch_is_new[:, None, :])
            & is_valid[:, :, None]
            & is_valid[:, None, :]
        )
        is_candidate = (
            new_pairs
            & (scores > thresholds[batch][:, :, None])
            & ~np.eye(width, dtype=bool)
        )
        if is_candidate.sum() > degree * batch.size:
            is_candidate &= (
                scores
                >= np.partition(np.where(is_candidate, scores, -np.inf), -degree)[
                    :, :, -degree, None
                ]
            )
        group, src, dst = np.nonzero(is_candidate)
        results.append((batch[group, src], batch[group, dst], scores[is_candidate]))
        if sum(len(row_idx) for row_idx, _, _ in results[1:]) > max(
            len(results[0][0]), _SCORE_BATCH_SIZE
        ):
            results = [merge_top_k(results)]
    row_idx, candidates, scores = merge_top_k(results)
    return build_proposals(nodes, row_idx, nodes[candidates], scores)


def _build_member_matrix(
    row_idx: np.ndarray, memberships: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of member indices, one row per group padded with -1, and a mask of the new members."""
    order = np.lexsort((-memberships, row_idx, memberships >> 1))
    order = order[changes(memberships[order] >> 1, row_idx[order])]
    starts, ends = runs(memberships[order] >> 1)
    positions = expand_ranges(np.zeros_like(starts), ends - starts)
    members = np.full((len(starts), (ends - starts).max()), -1)
    is_new = np.zeros(members.shape, bool)
    members[positions], is_new[positions] = row_idx[order], memberships[order] & 1
    return members, is_new


def _build_adjacency_lists(lists: DataFrame, degree: int, num_nodes: int) -> DataFrame:
    """Link each node to its neighbours, its nearest reverse neighbours and a few random nodes."""
    edges = lists.select(
        "node",
        F.inline(F.arrays_zip("neighbours", "scores")).alias("neighbour", "score"),
    )
    nearest = _limit_edges_per_neighbour(edges, degree, F.desc("score"))
    reverse_links = nearest.groupBy(F.col("neighbour").alias("node")).agg(
        F.collect_list("node").alias("backward")
    )
    random_links = [
        F.pmod(F.xxhash64(F.lit(i), "node"), F.lit(max(num_nodes, 1)))
        for i in range(_RANDOM_LINKS)
    ]
    links = F.array_distinct(
        F.concat(
            "neighbours", F.coalesce("backward", F.array()), F.array(*random_links)
        )
    )
    return lists.join(reverse_links, "node", "left").select(
        "node", links.alias("links")
    )
