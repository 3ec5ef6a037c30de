"""Distributed connected components for graphs of any size, computed by iterative Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from newsift.llm.kernels.minhash import connected_components

EDGES_PER_TASK = 1_000_000


def component_roots(
    edges: DataFrame,
    checkpoint: Callable[[DataFrame], DataFrame],
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two long columns. In each iteration, every task contracts its partition into star
    graphs. Each node then links its other neighbours to its smallest one and jumps to that
    neighbour's parent. This uses only partial aggregates and joins that Spark can split, so no task
    needs all edges of a high-degree node. ``checkpoint`` truncates the lineage in each iteration.
    """
    edges = checkpoint(edges.toDF("node", "root"))
    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        edges = checkpoint(
            edges.repartition(num_partitions).mapInArrow(
                _contract_to_stars, "node long, root long"
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = checkpoint(_propagate_roots(edges))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        left, right = pa.Table.from_batches(batches).columns
        nodes, roots = connected_components(left.to_numpy(), right.to_numpy())
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("has_root") & (count("*") > 1)).alias("is_inner")
    )
    return not node_flags.agg(bool_or("is_inner")).first()[0]


def _propagate_roots(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("root"))
    joined_df = edges.join(
        prepare_for_skew_join(parents.toDF("node", "parent")), "node"
    ).join(prepare_for_skew_join(parents.toDF("root", "above")), "root", "left")
    source = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        source.alias("node"), coalesce("above", "root").alias("root")
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate so it can be joined back to rows with a skewed join key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    """
    return aggregated_df.hint("rebalance")
