"""Connected components of a graph of any size and diameter.

The large-star and small-star steps of Kiveris et al. (Connected Components in MapReduce and Beyond,
SoCC 2014) flatten a chain in a logarithmic number of iterations. Between iterations, each task also
contracts the components within a bounded batch of edges. Fuller batches mean fewer iterations,
so the number of these tasks scales with the edge count rather than the cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from earlybell.operators.skew import with_group_aggregates
from earlybell.storage.workspace import materialize

# Approximate number of edges a task holds in memory at a time.
BATCH_LINKS = 500_000


def find_connected_components(df: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with its ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    edges = df.select(
        greatest(*df.columns).alias("node"), least(*df.columns).alias("root")
    )
    while True:
        edges = materialize(_contract_local_components(materialize(edges)))
        if _has_converged(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges))).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("node", "neighbour")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), count("*").alias("degree"))
    )
    return node_stats.where(
        (col("smallest") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour = F.min("neighbour").alias("smallest")
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], min_neighbour, spread_by=["neighbour"]
    )
    larger_neighbours = neighbours.where(col("neighbour") > col("node"))
    return (
        larger_neighbours.select("neighbour", least("node", "smallest"))
        .toDF("node", "root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(
        edges, ["node"], F.min("root").alias("smallest"), spread_by=["root"]
    )
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return neighbours.select(source_node, "smallest").toDF("node", "root")


def _contract_local_components(edges: DataFrame) -> DataFrame:
    batch_size = BATCH_LINKS

    def rebatch(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for chunk in chunks:
            buffer.append(chunk)
            if sum(map(len, buffer)) >= batch_size:
                yield pd.concat(buffer)
                buffer = []
        if buffer:
            yield pd.concat(buffer)

    def contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rebatch(batches):
            codes, node_ids = pd.factorize(
                pd.concat([batch["node"], batch["root"]]), sort=True
            )
            endpoints = codes.reshape(2, -1)
            parent = np.arange(len(node_ids))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                roots = parent[endpoints]
                np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            is_non_root = parent != np.arange(len(node_ids))
            yield pd.DataFrame(
                {"node": node_ids[is_non_root], "root": node_ids[parent[is_non_root]]}
            )

    num_partitions = max(math.ceil(edges.count() / batch_size), 1)
    return (
        edges.coalesce(num_partitions)
        .sortWithinPartitions("root")
        .mapInPandas(contract_batches, edges.schema)
    )
