"""Exact top-k inner-product search, using ball-tree branch and bound within each shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each
task searches one (shard, block) pair. Shards are processed in waves that grow geometrically. After
each wave the running top-k is materialized, and every query's k-th score is passed to all shards
in the next wave. They use it as an initial pruning threshold and return only candidates that can
still enter the top-k.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    rint,
    sequence,
    transform,
    when,
    xxhash64,
)

from newsift.llm.frames import (
    arrow_schema,
    require,
    shard_count,
    materialize,
    temp_materializer,
)
from newsift.llm.kernels.ball_tree import NO_SCORE, BallTree
from newsift.operators.ordering import top_k_per_group
from newsift.session import create_small_dataframe

SHARD_ROWS = 32_768
BLOCK_ROWS = 8_192
WAVE_GROWTH = 8

_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite.

    The integer results are kept as doubles, which represent them exactly at any magnitude.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_finite = forall(scaled, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    floored = transform(scaled, lambda x: rint(x) - (rint(x) > x).cast("int"))
    return when(is_finite, floored)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer-valued ``vector`` (see :func:`quantize`).
    Self-matches are excluded by id and ties go to the smaller id. Queries with fewer than ``k``
    candidates return fewer rows.

    Rows with a null id or vector are ignored. Inputs are deduplicated by id, keeping the greatest
    vector. Shorter vectors are zero-padded, and scores are clamped to the 64-bit range.
    ``shard_rows`` and ``block_rows`` limit task size and do not affect the result.
    """
    require(min(k, shard_rows, block_rows) > 0, "k and the task sizes must be positive")
    spark = vectors.sparkSession
    schema = arrow_schema(_MATCH_SCHEMA)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return schema.empty_table()
        vector_matrix, query_matrix = _to_matrices(shard["vector"], block["vector"])
        query_ids = block["query_id"].to_numpy()
        thresholds = block["floor"].fill_null(NO_SCORE)
        tree = BallTree(shard["vec_id"].to_numpy(), vector_matrix)
        ids, scores = tree.search(query_ids, query_matrix, thresholds.to_numpy(), k)
        rows, cols = np.nonzero(scores > NO_SCORE)
        return pa.table([query_ids[rows], ids[rows, cols], scores[rows, cols]], schema)

    with temp_materializer(spark, "top-k") as materialize_temp:
        vectors, queries = materialize_temp(
            _deduplicate_vectors(vectors)
        ), materialize_temp(_deduplicate_vectors(queries))
        num_shards = shard_count(spark, vectors.count(), shard_rows)
        num_blocks = max(1, math.ceil(queries.count() / block_rows))
        vectors = vectors.withColumn("shard", _hash_partition_id("vec_id", num_shards))
        queries = queries.toDF("query_id", "vector").withColumn(
            "block", _hash_partition_id("query_id", num_blocks)
        )

        top_matches, start = (
            create_small_dataframe(spark, [], f"{_MATCH_SCHEMA}, place int"),
            0,
        )
        while start < num_shards:
            stop = min(num_shards, max(1, start * WAVE_GROWTH))
            thresholds = top_matches.filter(col("place") == k).selectExpr(
                "query_id", "score AS floor"
            )
            wave_vectors = vectors.filter(col("shard").between(start, stop - 1))
            wave_queries = queries.join(thresholds, "query_id", "left")
            wave_matches = (
                wave_vectors.withColumn("block", _explode_range(0, num_blocks))
                .groupBy("shard", "block")
                .cogroup(
                    wave_queries.withColumn(
                        "shard", _explode_range(start, stop)
                    ).groupBy("shard", "block")
                )
                .applyInArrow(search_shard, _MATCH_SCHEMA)
            )
            candidates = top_matches.drop("place").union(wave_matches)
            ranked = top_k_per_group(
                candidates, ["query_id"], [desc("score"), "vec_id"], k
            )
            top_matches, start = (
                materialize_temp(ranked)
                if stop < num_shards
                else materialize(ranked, "top-k")
            ), stop
    return top_matches.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<double>"))
    return typed.dropna().groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _hash_partition_id(column: str, num_partitions: int) -> Column:
    return pmod(xxhash64(column), lit(num_partitions)).cast("int")


def _explode_range(start: int, stop: int) -> Column:
    return explode(sequence(lit(start), lit(stop - 1)))


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    col_indices = np.arange(max(sizes.max() for sizes in lengths))
    matrices = [np.zeros((len(array), len(col_indices))) for array in arrays]
    for matrix, array, sizes in zip(matrices, arrays, lengths, strict=True):
        matrix[col_indices < sizes[:, None]] = array.flatten().to_numpy()
    return matrices
