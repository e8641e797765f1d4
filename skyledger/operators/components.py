"""Connected components of a graph of any size and diameter.

Edges are range-partitioned into bounded partitions, and each task computes its local components.
Nodes shared between partitions link those components into a much smaller, contracted graph, which
is solved recursively. Components are labelled with their lowest node under a new pseudo-random
order at each level, which shrinks the graph by a constant factor even when the ranges share
nothing (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from skyledger.operators.joins import join_lookup
from skyledger.warehouse import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum edges a task holds in memory. Tasks below the minimum fill ratio are not worth launching.
EDGES_PER_TASK = 1_000_000
_MIN_FILL_RATIO = 0.05
_EDGE_COLUMNS = ("source", "target")


def with_components(
    nodes: DataFrame,
    edges: DataFrame,
    scope: Sequence[str],
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add ``component``, the representative node of each bigint ``node``'s connected component.

    ``edges`` holds undirected ``source`` and ``target`` pairs. The non-null ``scope`` columns define
    independent graphs: nodes are unique, and can be connected, only within the same scope.
    """
    labels = _label_components(
        edges.select(*scope, "source", "target"), list(scope), edges_per_task, level=0
    )
    return _apply_labels(nodes, labels, scope, "node", "component")


def _label_components(
    edges: DataFrame, scope: list[str], edges_per_task: int, level: int
) -> DataFrame:
    """Return the component ``label`` of every ``node`` that has an edge."""
    edges = checkpoint(edges)
    min_partitions = edges.count() / edges_per_task
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(1, min_partitions, min(parallelism, min_partitions / _MIN_FILL_RATIO))
    )
    local_labels = checkpoint(
        _label_within_partitions(edges, scope, num_partitions, level)
    )
    if num_partitions == 1:
        return local_labels

    min_hash_label = F.min(struct(xxhash64("label", lit(level)), "label"))["label"]
    node_labels = checkpoint(
        local_labels.groupBy(*scope, "node").agg(min_hash_label.alias("label"))
    )
    label_edges = local_labels.where(col("node") != col("label")).toDF(
        *scope, "source", "target"
    )
    for endpoint in _EDGE_COLUMNS:
        label_edges = _apply_labels(label_edges, node_labels, scope, endpoint, endpoint)
    contracted_edges = label_edges.where(col("source") != col("target")).select(
        *scope,
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    contracted_labels = _label_components(
        contracted_edges.distinct(), scope, edges_per_task, level + 1
    )
    return checkpoint(
        _apply_labels(node_labels, contracted_labels, scope, "label", "label")
    )


def _apply_labels(
    df: DataFrame,
    labels: DataFrame,
    scope: Sequence[str],
    node_col: str,
    output_col: str,
) -> DataFrame:
    """Set ``output_col`` to the label of ``node_col``, falling back to the node itself."""
    lookup_df = labels.select(
        *scope, col("node").alias(node_col), col("label").alias("_label")
    )
    joined_df = join_lookup(df, lookup_df, [*scope, node_col], "left")
    return joined_df.withColumn(output_col, coalesce("_label", node_col)).drop("_label")


def _label_within_partitions(
    edges: DataFrame, scope: list[str], num_partitions: int, level: int
) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if frames := list(batches):
            yield _label_local_components(pd.concat(frames, ignore_index=True), scope)

    output_schema = edges.toDF(*scope, "node", "label").schema
    rank_cols = {
        f"{endpoint}_rank": xxhash64(endpoint, lit(level)) for endpoint in _EDGE_COLUMNS
    }
    partitioned_edges = edges.repartitionByRange(num_partitions, *edges.columns)
    return partitioned_edges.withColumns(rank_cols).mapInPandas(
        label_partition, output_schema
    )


def _label_local_components(edges: pd.DataFrame, scope: list[str]) -> pd.DataFrame:
    """Label each node in ``edges`` with the lowest-ranked node in its local component."""
    columns = ["rank", "node", *scope]
    endpoints = pd.concat(
        edges[[f"{endpoint}_rank", endpoint, *scope]].set_axis(columns, axis=1)
        for endpoint in _EDGE_COLUMNS
    )
    node_indexes = endpoints.groupby(columns, sort=True).ngroup().to_numpy()
    nodes = endpoints.iloc[np.unique(node_indexes, return_index=True)[1]]
    roots = find_component_roots(*np.split(node_indexes, 2), len(nodes))
    return nodes[[*scope, "node"]].assign(label=nodes["node"].to_numpy()[roots])


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return each node's component root using vectorised union-find.

    Link higher roots to lower ones and compress paths until every edge's endpoints share a root.
    """
    roots = np.arange(num_nodes)
    while (roots_differ := roots[sources] != roots[targets]).any():
        sources = roots[sources[roots_differ]]
        targets = roots[targets[roots_differ]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
