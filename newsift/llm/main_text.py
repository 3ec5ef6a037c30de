"""Extract the main text of web pages by removing boilerplate repeated across a host.

Pages are parsed into blocks before the shuffle. The blocks are then grouped by host, their token
streams are concatenated, and a suffix array finds long substrings shared by many distinct pages.
Blocks covered by those substrings form the host's template; runs of unique blocks are retained.

A large host has one suffix array per shard, and their counts are summed before any page is
filtered. Shuffling every count would cost several times the text size, so a first pass prunes
substrings that cannot reach the rule's share of the host, and a second counts the rest exactly.

Adverts, teasers and reader comments differ from page to page, so repetition cannot detect them.
They are recognised by their markup during parsing (see ``kernels.html_blocks``).
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from newsift.llm.copies import compute_with_dedup
from newsift.llm.frames import (
    arrow_schema,
    require,
    materialize,
    to_utf8_bytes,
    with_text_columns,
    temp_materializer,
)
from newsift.llm.kernels.arrays import bounded_slices, change_mask, run_offsets
from newsift.llm.kernels.html_blocks import Block, parse_blocks
from newsift.llm.kernels.templates import (
    PageCounts,
    TemplateRule,
    select_article_blocks,
    select_candidate_blocks,
)
from newsift.llm.kernels.texts import BATCH_BYTES, ROW_BYTES, as_strings
from newsift.llm.url_rules import url_host
from newsift.operators.lookup import LookupTable

SHARD_BYTES = 4 << 20

# The row with a null substring holds the shard's total number of distinct pages.
_COUNTS_SCHEMA = "host binary, substring long, pages long"
_PAGE_SUBSTRINGS_SCHEMA = "host binary, digest binary, substrings array<long>"
_COUNT_BYTES = 32


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Replace ``html`` with the article ``text``, one line per block in document order.

    A host with more than ``shard_bytes`` of blocks is split into shards of about that size. Pages
    are always filtered using host-wide counts, so ``shard_bytes`` does not affect the result.

    Null HTML is treated as empty, and a page without an article gets an empty text. Pages without
    a host are not compared with other pages. Pages with identical candidate blocks count once, so
    duplicate rows and mirrored articles keep their text. Each input row produces one output row.
    """
    require(
        shard_bytes > 0 and rule.min_tokens > 0,
        "shard_bytes and min_tokens must be positive",
    )
    with_host = pages.select(
        url_host("url").cast("binary").alias("host"),
        to_utf8_bytes("html").alias("text"),
        struct("*").dropFields("html", "text").alias("row"),
    )
    parsed = with_text_columns(
        with_host, "blocks binary, size long", _parse_and_compress_pages
    ).drop("text")
    parsed = materialize(parsed, "page-blocks")
    dedup_key = xxhash64("host", "blocks")
    articles = compute_with_dedup(
        parsed, dedup_key, lambda df: _extract_page_texts(df, rule, shard_bytes)
    )
    return articles.select("row.*", "text")


def _extract_page_texts(
    parsed: DataFrame, rule: TemplateRule, shard_bytes: int
) -> DataFrame:
    """Map parsed pages (``host``, ``blocks``, ``size``, ``row``) to ``row`` and article ``text``."""
    host_bytes = F.sum(col("size") + ROW_BYTES)
    shards_per_host = parsed.groupBy("host").agg(
        ceil(host_bytes / shard_bytes).alias("shards")
    )
    large_hosts = LookupTable.measured(
        materialize(shards_per_host.filter("shards > 1"), "large-hosts"), "host"
    )

    # Identical pages hash to the same shard, so per-shard distinct counts sum to the host's count.
    shard = pmod(xxhash64("blocks"), coalesce("shards", lit(1)))
    sharded = large_hosts.attach(parsed).withColumn("shard", shard)
    is_split = isnotnull("shards") & (length("host") > 0)
    host_counts = _host_counts(sharded.filter(is_split).drop("row"), rule)

    def extract_batch(pages: pa.Table) -> pa.Table:
        return _extract_articles(pages, rule)

    schema = StructType([parsed.schema["row"]]).add("text", "string")
    unsplit_articles = (
        sharded.filter(~is_split)
        .groupBy("host", "shard")
        .applyInArrow(extract_batch, schema)
    )
    return unsplit_articles.unionByName(
        _apply_with_host_counts(
            sharded.filter(is_split), host_counts, extract_batch, schema
        )
    )


def _host_counts(sharded: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return one row per host with exact page counts for its candidate template substrings.

    In the first pass, each shard omits substrings found on at most half the required share of its
    pages. This undercounts by at most half the host's threshold, so a template still reaches the
    other half. Regardless of host size, the number of candidates is bounded by the mean tokens per
    page divided by that half share.
    """
    half_share = min(rule.min_share, rule.article_share) / 2
    counts_schema = arrow_schema(_COUNTS_SCHEMA)
    matches_schema = arrow_schema(_PAGE_SUBSTRINGS_SCHEMA)

    def count_substrings(shard: pa.Table) -> pa.Table:
        pages = list(_distinct_pages(shard).values())
        counts = PageCounts.of(pages, rule.min_tokens, half_share * len(pages))
        substrings = pa.concat_arrays(
            [pa.array(counts.substrings), pa.nulls(1, pa.int64())]
        )
        host = pa.repeat(shard["host"][0], len(substrings))
        return pa.table(
            [host, substrings, np.append(counts.pages, counts.total)], counts_schema
        )

    def match_candidates(batch: pa.Table) -> pa.Table:
        pages = list(
            map(
                _deserialize_blocks,
                batch["blocks"].to_pylist(),
                batch["size"].to_pylist(),
            )
        )
        matches = pa.array(
            _parse_page_counts(batch).held_by(pages, rule.min_tokens),
            pa.list_(pa.int64()),
        )
        return pa.table([batch["host"], batch["digest"], matches], matches_schema)

    with temp_materializer(sharded.sparkSession, "shard-counts") as materialize_temp:
        partial_counts = sharded.groupBy("host", "shard").applyInArrow(
            count_substrings, _COUNTS_SCHEMA
        )
        merged_counts = materialize_temp(
            partial_counts.groupBy("host", "substring").agg(
                F.sum("pages").alias("pages")
            )
        )
        host_totals = merged_counts.filter(isnull("substring")).selectExpr(
            "host", "pages AS total"
        )
        candidates = materialize_temp(
            _filter_frequent_substrings(
                merged_counts.dropna(subset="substring"), host_totals, half_share
            ).dropna()
        )

        with_digest = sharded.withColumn("digest", unhex(sha2("blocks", 256)))
        matches = _apply_with_host_counts(
            with_digest,
            candidates,
            match_candidates,
            StructType.fromDDL(_PAGE_SUBSTRINGS_SCHEMA),
        ).distinct()
        occurrences = matches.select("host", explode("substrings").alias("substring"))
        exact_counts = occurrences.groupBy("host", "substring").agg(
            count("*").alias("pages")
        )
        return materialize(
            _filter_frequent_substrings(exact_counts, host_totals, 2 * half_share),
            "host-counts",
        )


def _filter_frequent_substrings(
    substring_counts: DataFrame, host_totals: DataFrame, min_share: float
) -> DataFrame:
    """Return each host's page ``total`` and any substring ``counts`` reaching ``min_share`` of it."""
    frequent = (
        substring_counts.join(host_totals, "host")
        .filter(col("pages") >= floor(col("total") * min_share))
        .groupBy("host")
        .agg(sort_array(collect_list(struct("substring", "pages"))).alias("counts"))
    )
    return host_totals.join(frequent, "host", "left")


def _apply_with_host_counts(
    pages: DataFrame,
    host_counts: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Join the host counts to the pages and apply ``func`` to small, single-host batches."""

    def apply_per_host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host_codes = batch["host"].dictionary_encode().indices.to_numpy()
            order = np.argsort(host_codes)
            sizes = batch["size"].to_numpy() + ROW_BYTES
            for start, stop in itertools.pairwise(
                run_offsets(change_mask(host_codes[order]))
            ):
                row_idx = order[start:stop]
                for row_slice in bounded_slices(sizes[row_idx], BATCH_BYTES):
                    yield from func(
                        pa.table(batch.take(row_idx[row_slice]))
                    ).to_batches()

    lookup = LookupTable.measured(host_counts, "host")
    num_counts = host_counts.agg(F.sum(array_size("counts"))).first()[0] or 0
    lookup = replace(lookup, size_bytes=lookup.size_bytes + _COUNT_BYTES * num_counts)
    return lookup.attach(pages, "inner").mapInArrow(apply_per_host, schema)


def _parse_page_counts(pages: pa.Table) -> PageCounts:
    substrings, counts = pages["counts"][:1].combine_chunks().flatten().flatten()
    return PageCounts(
        substrings.to_numpy(), counts.to_numpy(), pages["total"][0].as_py()
    )


def _parse_and_compress_pages(batch: pa.Array) -> list:
    """Return each page's candidate blocks, compressed for the shuffle, and uncompressed size."""
    pages = (
        select_candidate_blocks(parse_blocks(page))
        for page in as_strings(batch).to_pylist()
    )
    payloads = [json.dumps(blocks, ensure_ascii=False).encode() for blocks in pages]
    return [
        [pa.compress(payload, "zstd", asbytes=True) for payload in payloads],
        list(map(len, payloads)),
    ]


def _deserialize_blocks(content: bytes, size: int) -> list[Block]:
    entries = json.loads(pa.decompress(content, size, "zstd", asbytes=True))
    return [
        Block(text, tag, tuple(ancestors), *rest)
        for text, tag, ancestors, *rest in entries
    ]


def _distinct_pages(shard: pa.Table) -> dict[bytes, list[Block]]:
    sizes = dict(
        zip(shard["blocks"].to_pylist(), shard["size"].to_pylist(), strict=True)
    )
    return {
        content: _deserialize_blocks(content, size) for content, size in sizes.items()
    }


def _extract_articles(shard: pa.Table, rule: TemplateRule) -> pa.Table:
    """Extract articles from all of a host's pages, or from a subset with host-wide ``counts``."""
    distinct_pages = _distinct_pages(shard)
    pages = list(distinct_pages.values())
    host_counts = _parse_page_counts(shard) if "counts" in shard.column_names else None
    unique_blocks = (
        rule.unique_blocks(pages, host_counts) if shard["host"][0].as_py() else pages
    )
    articles = (
        "\n".join(block.text for block in blocks)
        for blocks in map(select_article_blocks, pages, unique_blocks)
    )
    texts = dict(zip(distinct_pages, articles, strict=True))
    column = pa.array(
        [texts[content] for content in shard["blocks"].to_pylist()], pa.string()
    )
    return shard.select(["row"]).append_column("text", column)
