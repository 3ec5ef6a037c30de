"""Near-duplicate detection using one-permutation MinHash, LSH banding and star graphs.

1. Sketch every document in one pass. Documents with identical shingle sets collapse into one node.
2. Bucket the nodes by band. Each node is compared only with the bucket's centre, its smallest node,
   so a bucket of n nodes yields n - 1 candidate edges. Edges are verified on the full shingle sets.
3. Two nodes may be similar even if neither is similar to the centre. Buckets that still span
   several components are therefore resolved exactly, tile by tile, to recover the missed edges.

With the default 40 bands of 6 rows, two texts with Jaccard similarity 0.8 share no bucket with a
probability of 5 in a million; at 0.85 it is 6 in a billion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from newsift.llm.components import (
    EDGES_PER_TASK,
    component_roots,
    prepare_for_skew_join,
)
from newsift.llm.frames import (
    require,
    materialize,
    to_utf8_bytes,
    with_text_columns,
    temp_materializer,
)
from newsift.llm.kernels.arrays import mix64, sizes_to_offsets, reduce_runs
from newsift.llm.kernels.minhash import band_keys, signatures, spanning_links
from newsift.llm.kernels.texts import Texts, as_binaries, as_lists


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose Jaccard similarity is at least ``percent`` percent.

    Each shingle has ``shingle_words`` words, split on ASCII whitespace with ASCII letters
    lowercased. ``tile_shingles`` and ``edges_per_task`` bound per-task memory and do not affect
    the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    tile_shingles: int = 250_000
    edges_per_task: int = EDGES_PER_TASK

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text, and per-text offsets."""
        return Texts.of(texts).ascii_lower().words().shingle_sets(self.shingle_words)


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and the row with that id is
    kept. A final ``text_hash`` column distinguishes rows that share an id.

    A text shorter than the shingle width forms one shingle. Null texts and texts without words have
    no shingles and match nothing. Duplicate rows get identical results. Null ids sort last, and
    empty input produces empty output.
    """
    require(config.shingle_words > 0, "a shingle needs at least one word")
    require(0 < config.percent <= 100, "percent must lie between 1 and 100")
    texts = docs.select(_row_key().alias("row"), "text")
    with temp_materializer(docs.sparkSession, "near-duplicates") as materialize_temp:
        sketches = materialize_temp(_compute_sketches(texts, config))
        nodes = materialize_temp(
            sketches.filter(col("size") > 0)
            .groupBy("digest", "size")
            .agg(F.min("row").alias("row"), first("buckets").alias("buckets"))
            .withColumn("node", monotonically_increasing_id())
        )
        roots = _find_component_roots(nodes, texts, config, materialize_temp)

        nodes_with_roots = _with_roots(nodes.select("node", "digest", "row"), roots)
        canonical_rows = nodes_with_roots.groupBy("root").agg(
            F.min("row").alias("first")
        )
        canonical_by_digest = nodes_with_roots.join(
            prepare_for_skew_join(canonical_rows), "root"
        ).select("digest", "first")
        canonical_key = coalesce("first", "row")
        groups = sketches.join(canonical_by_digest, "digest", "left").select(
            "row.doc_id",
            col("size").alias("n_shingles"),
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == col("row")).alias("kept"),
            "row.text_hash",
        )
        return materialize(groups, "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, preserving all columns."""
    canonical_rows = near_duplicate_groups(docs, config).filter("kept")
    canonical_keys = canonical_rows.select(
        struct("doc_id", "text_hash").cast("string").alias("key")
    )
    join_key = _row_key().dropFields("is_last").cast("string")
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    # Duplicates are reduced map-side, and the join reuses the shuffle if the key is not a struct.
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _row_key() -> Column:
    """Build a row key that handles null or duplicate ids and sorts by id with nulls last."""
    return struct(
        isnull("doc_id").alias("is_last"),
        "doc_id",
        xxhash64(to_utf8_bytes()).alias("text_hash"),
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        shingles, offsets = config.sets(batch)
        digest_halves = [
            reduce_runs(np.add, hashes, offsets)
            for hashes in (shingles, mix64(shingles))
        ]
        digests = as_binaries(
            np.column_stack(digest_halves), 16 * np.arange(len(offsets))
        )
        signature = signatures(shingles, offsets, config.bands * config.band_rows)
        keys = band_keys(signature, config.band_rows).view(np.int64).ravel()
        buckets = as_lists(keys, config.bands * np.arange(len(offsets)))
        return [np.diff(offsets), digests, buckets]

    columns = "size long, digest binary, buckets array<long>"
    return with_text_columns(texts, columns, sketch_batch).drop("text")


def _find_component_roots(
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the component root of each node connected to a smaller node by verified edges."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("centre"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    members = materialize_temp(
        node_buckets.join(prepare_for_skew_join(shared_buckets), "bucket")
    )
    shingle_sets = materialize_temp(
        _compute_shingle_sets(nodes.join(members, "node", "left_semi"), texts, config)
    )

    leaf_nodes = members.filter(col("node") != col("centre"))
    edges = _verify_candidate_pairs(
        leaf_nodes.select("node", "centre").distinct(), shingle_sets, config.percent
    )
    roots = component_roots(edges, materialize_temp, config.edges_per_task)

    unresolved = materialize_temp(
        _filter_unresolved_buckets(
            _with_roots(leaf_nodes.filter(col("members") > 2), roots)
        )
    )
    if unresolved.isEmpty():
        return roots
    candidates = _filter_by_shingle_overlap(
        shingle_sets.join(unresolved, "node", "left_semi"), config.percent
    )
    edges = _find_remaining_edges(
        materialize_temp(unresolved.join(candidates, "node")), shingle_sets, config
    )
    return component_roots(roots.union(edges), materialize_temp, config.edges_per_task)


def _compute_shingle_sets(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> list:
        shingles, offsets = config.sets(batch)
        return [as_lists(shingles.view(np.int64), offsets)]

    node_texts = (
        texts.join(nodes.select("row", "node"), "row").select("node", "text").distinct()
    )
    return with_text_columns(node_texts, "shingles array<long>", shingle_batch).drop(
        "text"
    )


def _verify_candidate_pairs(
    edges: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    # Join the centres' shingle sets last to avoid shuffling a copy for every edge.
    pairs = edges.join(shingle_sets, "node").join(
        shingle_sets.toDF("centre", "other"), "centre"
    )
    intersection_size = size(array_intersect("shingles", "other")).cast("long")
    total_size = size("shingles").cast("long") + size("other")
    return pairs.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("node", "centre")


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _filter_unresolved_buckets(leaf_nodes: DataFrame) -> DataFrame:
    """Return the leaf (non-centre) nodes of buckets whose leaves span multiple components."""
    bucket_flags = leaf_nodes.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("is_mixed")
    )
    mixed_buckets = prepare_for_skew_join(bucket_flags.filter("is_mixed"))
    return leaf_nodes.join(mixed_buckets, "bucket").select("bucket", "node", "root")


def _filter_by_shingle_overlap(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the nodes, with their set sizes, that have enough shared shingles to reach ``percent``.

    This prunes, in linear time, the many texts that share a bucket only due to a common passage.
    """
    exclusive_counts = (
        shingle_sets.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    sizes = shingle_sets.select("node", size("shingles").cast("long").alias("size"))
    is_candidate = 100 * coalesce("own", lit(0)) <= (100 - percent) * col("size")
    return sizes.join(exclusive_counts, "node", "left").filter(is_candidate).drop("own")


def _find_remaining_edges(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the members outside each bucket's largest component with all of its members.

    Those outside the largest component form the probe side (``is_stray``). Each bucket is split
    into tiles of bounded size, and a task compares one probe tile with one member tile. Buckets
    with identical members are deduplicated.
    """
    components = members.groupBy("bucket", "root").agg(
        F.sum("size").alias("size"), bit_xor(xxhash64("node")).alias("content")
    )
    buckets = (
        components.groupBy("bucket")
        .agg(
            max_by("root", struct("size", "root")).alias("main"),
            ceil(F.sum("size") / config.tile_shingles).alias("tiles"),
            ceil((F.sum("size") - F.max("size")) / config.tile_shingles).alias(
                "stray_tiles"
            ),
            bit_xor("content").alias("content"),
        )
        .filter(col("stray_tiles") > 0)
        .groupBy("content", "main", "tiles", "stray_tiles")
        .agg(F.min("bucket").alias("bucket"))
    )
    tiled = members.join(buckets, "bucket")

    def build_tile_id(count_col: str, is_partitioned: bool) -> Column:
        if is_partitioned:
            return pmod(xxhash64("node"), count_col)
        return explode(sequence(lit(0), col(count_col) - 1))

    def assign_tiles(df: DataFrame, is_probe: bool) -> DataFrame:
        return df.select(
            *("bucket", "node", "root", lit(is_probe).alias("is_stray")),
            build_tile_id("stray_tiles", is_probe).alias("stray_tile"),
            build_tile_id("tiles", not is_probe).alias("tile"),
        )

    def find_edges(tile_pair: pa.Table) -> pa.Table:
        shingles = tile_pair["shingles"].combine_chunks()
        nodes = tile_pair["node"].to_numpy()
        pairs = spanning_links(
            shingles.flatten().to_numpy(),
            sizes_to_offsets(shingles.value_lengths().to_numpy()),
            tile_pair["root"].to_numpy(),
            np.flatnonzero(tile_pair["is_stray"]),
            config.percent,
        )
        left, right = nodes[np.array(pairs, np.int64).reshape(-1, 2).T]
        return pa.table({"node": left, "root": right})

    tile_assignments = assign_tiles(
        tiled.filter(col("root") != col("main")), True
    ).union(assign_tiles(tiled, False))
    return (
        tile_assignments.join(shingle_sets, "node")
        .groupBy("bucket", "stray_tile", "tile")
        .applyInArrow(find_edges, "node long, root long")
    )
