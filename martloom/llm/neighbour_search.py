"""Batched greedy beam search over a neighbour graph.

Each query keeps a *beam* of the best nodes visited so far. Each step joins the nodes newly added to a beam with their
links, shuffles the query to the linked nodes' blocks for scoring, and merges the best candidates into the beam. The
search ends when no beam changes. Neither the graph nor the queries are ever broadcast or collected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.arrays import to_matrix, changes, flatten_list_array, runs, slices
from martloom.llm.neighbour_graph import NeighbourGraph
from martloom.llm.neighbour_lists import (
    PROPOSAL_SCHEMA,
    assign_node_ids,
    build_proposals,
    compute_block_count,
    group_by_block,
    init_neighbour_lists,
    merge_proposals,
    admission_threshold,
    materialize_lists,
    filter_valid_vectors,
)
from martloom.llm.scratch import materialize_to_scratch
from martloom.operators.joins import lookup_join
from martloom.sinks.tables import empty_dataframe

BEAM_WIDTH = 160
MIN_RECALL = 0.93
RECALL_QUERIES = 500
# Beam entries per block: wider beams mean fewer queries per block.
_BLOCK_ENTRIES = 128 * BEAM_WIDTH
_LANE_VISITS = 2**14
_COMPONENTS_PER_BATCH = 2**17


class SearchResult(NamedTuple):
    found: DataFrame
    beam: int
    recall: float


def search_to_recall(
    graph: NeighbourGraph,
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    min_recall: float = MIN_RECALL,
    beam: int = BEAM_WIDTH,
) -> SearchResult:
    """Run :func:`search_graph`, doubling the beam width until :func:`measure_recall` reaches ``min_recall``.

    Recall at a fixed beam width drops as the table grows. With doubling, the total cost is at most about twice that
    of the final search. Doubling also stops once the beam covers the whole graph, since recall cannot improve further.
    """
    queries = queries.filter(F.size("embedding") == graph.dimensions)
    beam = max(beam, k + 1)
    with materialize_to_scratch(
        _compute_ground_truth(embeddings, queries, k, RECALL_QUERIES)
    ) as ground_truth:
        while True:
            results = materialize_to_scratch(search_graph(graph, queries, k, beam))
            recall = _compute_recall(results.rows, ground_truth, k)
            if recall >= min_recall or beam >= graph.nodes.count():
                return SearchResult(results.rows, beam, recall)
            results.drop()
            beam *= 2


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, k: int, beam: int = BEAM_WIDTH
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries have a ``vec_id`` and an ``embedding``; those that would be invalid for indexing return no rows. The
    score is the double-precision inner product, ties go to the smaller id, and a query's own id is excluded.
    A wider ``beam`` improves recall, which can be checked with :func:`measure_recall`.
    """
    if not 0 < k < beam:
        raise ValueError("Expected 0 < k < beam.")
    vectors = filter_valid_vectors(queries, graph.dimensions)
    num_queries = vectors.count()
    num_blocks = compute_block_count(num_queries, max(_BLOCK_ENTRIES // beam, 1))
    table, num_updates = materialize_lists(
        _get_entry_points(graph, assign_node_ids(vectors, num_blocks)), num_blocks
    )
    while num_updates:
        visits_per_block = min(
            num_queries, num_updates * graph.most_links // graph.blocks
        )
        with table as beams:
            proposals = _score(
                graph,
                _expand_beams(graph, beams, beam, num_blocks),
                visits_per_block // _LANE_VISITS + 1,
            )
            table, num_updates = materialize_lists(
                merge_proposals(beams, proposals, beam, num_blocks), num_blocks
            )
    return _rank_results(graph, table.rows, vectors, k)


def measure_recall(
    embeddings: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    max_queries: int = RECALL_QUERIES,
) -> float:
    """Return the recall@k of ``results``, counting a row that ties with a true neighbour as a hit.

    Up to ``max_queries`` queries, sampled by hash, are searched by brute force. Recall is 1 if they have no neighbours.
    """
    with materialize_to_scratch(
        _compute_ground_truth(embeddings, queries, k, max_queries)
    ) as ground_truth:
        return _compute_recall(results, ground_truth, k)


def _compute_ground_truth(
    embeddings: DataFrame, queries: DataFrame, k: int, max_queries: int
) -> DataFrame:
    """Return the count (``n``) and minimum score (``bar``) of the exact top ``k`` for each sampled ``query_id``."""
    sample = (
        filter_valid_vectors(queries)
        .dropDuplicates(["vec_id"])
        .orderBy(F.xxhash64("vec_id"))
    )
    sample = sample.limit(max_queries).toArrow()
    if not len(sample):
        return empty_dataframe(
            queries.sparkSession, "query_id long, bar double, n long"
        )
    query_ids = sample["vec_id"].to_numpy().astype(np.int64)
    query_matrix = to_matrix(sample["vector"])

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_scores = np.full((len(query_ids), k), -np.inf)
        for batch in batches:
            scores = query_matrix @ to_matrix(batch["vector"]).T
            scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            top_scores = np.partition(np.hstack([top_scores, scores]), -k)[:, -k:]
        yield pa.record_batch(
            {"query_id": np.repeat(query_ids, k), "score": top_scores.ravel()}
        )

    vectors = filter_valid_vectors(embeddings, query_matrix.shape[1]).distinct()
    scores = vectors.mapInArrow(
        compute_top_scores, "query_id long, score double"
    ).filter(F.col("score") > float("-inf"))
    ranked = scores.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"))),
    )
    nearest = ranked.filter(F.col("rank") <= k).groupBy("query_id")
    return nearest.agg(F.min("score").alias("bar"), F.count("*").alias("n"))


def _compute_recall(results: DataFrame, ground_truth: DataFrame, k: int) -> float:
    meets_threshold = F.col("score") >= F.col("bar") - 1e-12 * F.abs("bar")
    hits = (
        results.filter(F.col("rank") <= k)
        .join(F.broadcast(ground_truth), "query_id")
        .filter(meets_threshold)
    )
    num_expected = ground_truth.agg(F.sum("n")).first()[0]
    return (
        hits.select("query_id", "rank").distinct().count() / num_expected
        if num_expected
        else 1.0
    )


def _get_entry_points(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Seed each search with the graph's first node, plus the node matching the query vector if there is one."""
    first_node = F.lit(graph.nodes.agg(F.min("node")).first()[0]).cast("long")
    with_match = queries.join(
        graph.nodes.select("vector", F.col("node").alias("twin")), "vector", "left"
    )
    return init_neighbour_lists(
        with_match, F.array_compact(F.array("twin", first_node))
    )


def _expand_beams(
    graph: NeighbourGraph, beams: DataFrame, beam: int, num_blocks: int
) -> DataFrame:
    """Return one row (a visit) per query and graph ``block``, listing the ``slots`` to score the query against."""
    active = beams.filter(F.size("fresh") > 0)
    links = graph.nodes.select(
        F.col("node").alias("reached"),
        F.array_append("links", F.col("node")).alias("links"),
    )
    expanded = (
        active.select("node", F.explode("fresh").alias("reached"))
        .join(links, "reached")
        .drop("reached")
    )
    num_graph_blocks = graph.blocks

    def route_queries(queries: pa.Table, frontier: pa.Table) -> pa.Table:
        queries = queries.sort_by("node")
        frontier_rows, targets = flatten_list_array(frontier["links"])
        query_rows = np.searchsorted(
            queries["node"].to_numpy(), frontier["node"].to_numpy()
        )[frontier_rows]
        beam_rows, beam_nodes = flatten_list_array(queries["neighbours"])
        slots_per_block = (
            max(targets.max(), beam_nodes.max(initial=0)) // num_graph_blocks + 1
        )

        def encode_keys(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            return (
                rows * num_graph_blocks + nodes % num_graph_blocks
            ) * slots_per_block + nodes // num_graph_blocks

        # A node already in the beam sorts just before the links to it, so deduplication drops those links too.
        keys = np.sort(
            np.concatenate(
                [
                    2 * encode_keys(beam_rows, beam_nodes),
                    2 * encode_keys(query_rows, targets) + 1,
                ]
            )
        )
        visit_keys, slots = np.divmod(
            keys[changes(keys >> 1) & (keys & 1 == 1)] >> 1, slots_per_block
        )
        starts, _ = runs(visit_keys)
        rows, block = np.divmod(visit_keys[starts], num_graph_blocks)
        slot_lists = pa.ListArray.from_arrays(
            np.append(starts, len(slots)).astype(np.int32), slots.astype(np.int32)
        )
        visits = queries.select(["node", "vector", "to_beat"]).take(rows)
        return visits.append_column("block", pa.array(block)).append_column(
            "slots", slot_lists
        )

    queries = active.select(
        F.col("node").alias("node"), "vector", "neighbours", admission_threshold(beam)
    )
    schema = (
        "node long, vector array<double>, to_beat double, block long, slots array<int>"
    )
    return (
        group_by_block(queries, num_blocks)
        .cogroup(group_by_block(expanded, num_blocks))
        .applyInArrow(route_queries, schema)
    )


def _score(graph: NeighbourGraph, visits: DataFrame, num_salts: int) -> DataFrame:
    """Score visits against their block's vectors. Queries are salted (``lane``) and blocks are replicated per salt."""
    num_blocks = graph.blocks

    def score_group(block_visits: pa.Table, nodes: pa.Table) -> pa.Table:
        if not (len(block_visits) and len(nodes)):
            return build_proposals(*np.zeros((4, 0), np.int64))
        return _score_block(
            block_visits,
            to_matrix(nodes.sort_by("node")["vector"]),
            nodes["block"][0].as_py(),
            num_blocks,
        )

    group_keys = {
        "block": F.col("node") % num_blocks,
        "lane": F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))),
    }
    replicated_nodes = (
        graph.nodes.select("node", "vector")
        .withColumns(group_keys)
        .groupBy(*group_keys)
    )
    salted_visits = visits.withColumn(
        "lane", F.pmod(F.hash("node"), F.lit(num_salts))
    ).groupBy(*group_keys)
    return salted_visits.cogroup(replicated_nodes).applyInArrow(
        score_group, PROPOSAL_SCHEMA
    )


def _score_block(
    visits: pa.Table, vectors: np.ndarray, block: int, num_blocks: int
) -> pa.Table:
    queries, (row_idx, slots) = to_matrix(visits["vector"]), flatten_list_array(
        visits["slots"]
    )
    # Block sizes vary slightly, so a random link's slot can be out of range. Wrap it around.
    slots, scores = slots % len(vectors), np.empty(len(slots))
    for batch in slices(
        np.broadcast_to(vectors.shape[1], len(slots)), _COMPONENTS_PER_BATCH
    ):
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.take(row_idx[batch], axis=0),
            vectors.take(slots[batch], axis=0),
        )
    is_candidate = scores >= visits["to_beat"].to_numpy()[row_idx]
    candidates = slots[is_candidate].astype(np.int64) * num_blocks + block
    return build_proposals(
        visits["node"].to_numpy(),
        row_idx[is_candidate],
        candidates,
        scores[is_candidate],
    )


def _rank_results(
    graph: NeighbourGraph, beams: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Map nodes back to ids and rank them. Intermediate steps keep ``k + 1`` rows, since one may be a self-match."""

    def top_n_per_group(
        df: DataFrame, n: int, partition_by: list[str], *order_by: Column
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by, "vec_id")
        )
        return df.withColumn("rank", rank).filter(F.col("rank") <= n)

    query_beams = beams.select(
        F.col("node").alias("seeker"),
        "vector",
        "neighbours",
        "scores",
        admission_threshold(k + 1),
    )
    joined = lookup_join(
        queries.distinct().withColumnRenamed("vec_id", "query_id"),
        query_beams,
        ["vector"],
        "inner",
    )
    entries = F.inline(F.arrays_zip("neighbours", "scores")).alias("node", "score")
    top_nodes = joined.select("query_id", "seeker", "to_beat", entries).filter(
        "score >= to_beat"
    )
    matches = lookup_join(
        top_nodes,
        top_n_per_group(graph.members.distinct(), k + 1, ["node"]).drop("rank"),
        ["node"],
        "inner",
    )
    neighbours = matches.filter(F.col("vec_id") != F.col("query_id"))
    return top_n_per_group(
        neighbours, k, ["query_id", "seeker"], F.desc("score")
    ).select("query_id", "rank", "vec_id", "score")
