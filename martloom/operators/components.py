"""Connected components for graphs of arbitrary diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.folders import materialize_as_table
from martloom.operators.joins import lookup_join

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    ``edges`` must have two non-null columns of the same type. Implements the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never increases, and the number of
    iterations is logarithmic in the longest path length. The small-star step is extended to cover as much of a
    partition as ``max_edges_in_memory`` allows.
    """
    endpoints = edges.columns
    parent_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).filter("node <> root")
    while True:
        # The first contraction leaves a high-degree node one edge per partition, so its edges then fit in one task.
        by_node = (
            _contract_partitions(parent_edges, max_edges_in_memory)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        parent_edges = materialize_as_table(
            _contract_partitions(by_node, max_edges_in_memory)
        )
        if _is_star_forest(parent_edges):
            return parent_edges
        parent_edges = _compress_paths(parent_edges)


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("above")
    )
    return lookup_join(edges, grandparents, ["root"]).select(
        "node", F.coalesce("above", "root").alias("root")
    )


def _contract_partitions(edges: DataFrame, max_edges_in_memory: int) -> DataFrame:
    """Contract each partition in chunks, pointing each node to the smallest node reachable within its chunk."""

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.Table.from_batches(batches).columns
        nodes = pc.unique(
            pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
        ).sort()
        src, dst = (pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges_in_memory:
                yield contract_chunk(buffer)
                buffer = []
        if buffer:
            yield contract_chunk(buffer)

    return edges.mapInArrow(contract_partition, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.some(F.col("side") == 0).alias("has_root"), F.count("*").alias("links")
    )
    return degrees.filter("has_root AND links > 1").isEmpty()
