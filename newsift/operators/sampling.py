"""Deterministic, exact-size samples and dataset splits.

Rows are ordered by a seeded hash of their ids, independent of file layout and partitioning.
No global sort is needed: two passes over the id columns find the boundary keys, and each row's
key is then compared with them, so the text is never shuffled.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    exists,
    expr,
    from_json,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from newsift.errors import InputError
from newsift.settings import SplitSettings

SPLITS = ("train", "val", "test")

BUCKET_BITS = (12, 6, 1)
MAX_HISTOGRAM_CELLS = 4_000_000
# A bucket containing a cutoff is subdivided until a single task can sort it.
MAX_SORTED_ROWS = 1_000_000


class SplitQuota(NamedTuple):
    """The number of rows of a stratum allocated to each split."""

    train: int
    val: int
    test: int


def seeded_hash(ids: Sequence[str], seed: int, salt: str) -> Column:
    """Return a 64-bit hash of the ids. Different salts give independent orderings for one seed."""
    return xxhash64(lit(f"{salt}:{seed}"), *ids)


class _BucketPosition(NamedTuple):
    """A row's bucket, its rank within that bucket, and the bucket's row count."""

    bucket: int
    rank: int
    rows: int

    @classmethod
    def of(cls, histogram: Mapping[int, int], row_number: int) -> _BucketPosition:
        """Convert a 1-based row number to a bucket position."""
        buckets, counts = zip(*sorted(histogram.items()))
        cumulative_counts = list(accumulate(counts))
        index = bisect_left(cumulative_counts, row_number)
        return cls(
            buckets[index],
            row_number - (cumulative_counts[index] - counts[index]),
            counts[index],
        )


_PositionsByStratum = Mapping[Any, Sequence[_BucketPosition]]


def _bucket(bits: int) -> Column:
    return expr(f"shiftright(key[0], {64 - bits})")


class ShuffledOrder:
    """An ordering of the rows in each stratum by a seeded 128-bit hash.

    Only a histogram of hash prefixes is collected to the driver: at most 4,096 counts per stratum,
    and fewer if there are so many strata that the total would exceed ``MAX_HISTOGRAM_CELLS``.
    """

    def __init__(
        self,
        df: DataFrame,
        ids: Sequence[str],
        seed: int,
        salt: str,
        stratum_col: str | None = None,
    ) -> None:
        stratum_expr = col(stratum_col) if stratum_col else lit(0)
        self._tag = concat_ws("=", lit("stratum"), stratum_expr.cast("string"))
        self._key = array(
            *(seeded_hash(ids, seed, hash_salt) for hash_salt in (salt, f"{salt} tie"))
        )
        self._keys = df.select(stratum_expr, self._tag, self._key).toDF(
            "stratum", "tag", "key"
        )
        for bits in BUCKET_BITS:
            counts_df = self._keys.groupBy(
                "stratum", "tag", _bucket(bits).alias("bucket")
            ).count()
            cells = counts_df.limit(MAX_HISTOGRAM_CELLS + 1).toArrow()
            if len(cells) <= MAX_HISTOGRAM_CELLS:
                break
        else:
            raise InputError(
                f"{stratum_col!r} has millions of values: split such rows without strata"
            )
        self._bits = bits
        self._tags: dict[Any, str] = {}
        self._histograms: dict[Any, dict[int, int]] = defaultdict(dict)
        for cell in cells.to_pylist():
            self._tags[cell["stratum"]] = cell["tag"]
            self._histograms[cell["stratum"]][cell["bucket"]] = cell["count"]

    @property
    def sizes(self) -> dict[Any, int]:
        """The row count of each stratum."""
        return {
            stratum: sum(counts.values())
            for stratum, counts in self._histograms.items()
        }

    def part_number(self, cutoffs: Mapping[Any, Sequence[int]]) -> Column:
        """Return each row's split index, given cumulative row-count cutoffs per stratum.

        With cutoffs 70 and 85, the first 70 rows get index 0, the next 15 get 1 and the rest get 2.
        """
        positions_by_stratum, bits = self._located(cutoffs)
        keys = self._keys_at(positions_by_stratum, bits)
        # A cutoff of 0 has no boundary row, so use an empty key, which sorts before all others.
        boundary_keys = {
            s: [keys.get((s, *pos[:2]), []) for pos in positions]
            for s, positions in positions_by_stratum.items()
        }
        stratum_boundaries = self._per_stratum(boundary_keys, self._tag)
        num_cutoffs = max(map(len, cutoffs.values()), default=0)
        return sum(
            (
                (self._key > stratum_boundaries[i]).cast("int")
                for i in range(num_cutoffs)
            ),
            lit(0),
        )

    def _per_stratum(
        self, pairs_by_stratum: Mapping[Any, Sequence[Sequence[int]]], tag: Column
    ) -> Column:
        """Look up the integer pairs for each row's stratum in a map literal."""
        lookup_json = json.dumps(
            {self._tags[stratum]: pairs for stratum, pairs in pairs_by_stratum.items()}
        )
        return from_json(lit(lookup_json), "map<string, array<array<bigint>>>")[tag]

    def _located(
        self, cutoffs: Mapping[Any, Sequence[int]]
    ) -> tuple[_PositionsByStratum, int]:
        """Return the cutoff positions in size-bounded buckets and the hash prefix length used."""
        positions_by_stratum = {
            s: [
                _BucketPosition.of(self._histograms[s], cutoff)
                for cutoff in stratum_cutoffs
            ]
            for s, stratum_cutoffs in cutoffs.items()
        }
        bits = self._bits
        while bits < 64 and any(
            pos.rows > MAX_SORTED_ROWS
            for positions in positions_by_stratum.values()
            for pos in positions
        ):
            next_bits, sub_histograms = min(64, bits + self._bits), defaultdict(dict)
            grouped = self._in_buckets(positions_by_stratum, bits).groupBy(
                "stratum", "bucket", _bucket(next_bits)
            )
            for stratum, bucket, sub_bucket, count in grouped.count().collect():
                sub_histograms[stratum, bucket][sub_bucket] = count
            positions_by_stratum = {
                s: [
                    _BucketPosition.of(sub_histograms[s, pos.bucket], pos.rank)
                    for pos in positions
                ]
                for s, positions in positions_by_stratum.items()
            }
            bits = next_bits
        return positions_by_stratum, bits

    def _in_buckets(
        self, positions_by_stratum: _PositionsByStratum, bits: int
    ) -> DataFrame:
        """Filter keys to the target buckets and add their stratum's positions as ``wanted``."""
        pairs_by_stratum = {
            stratum: [pos[:2] for pos in positions]
            for stratum, positions in positions_by_stratum.items()
        }
        target_positions = self._per_stratum(pairs_by_stratum, col("tag"))
        return (
            self._keys.withColumns(
                {"bucket": _bucket(bits), "wanted": target_positions}
            )
            .filter(
                col("bucket").isin(
                    {
                        pos.bucket
                        for positions in positions_by_stratum.values()
                        for pos in positions
                    }
                )
            )
            .filter(exists("wanted", lambda pos: pos[0] == col("bucket")))
        )

    def _keys_at(
        self, positions_by_stratum: _PositionsByStratum, bits: int
    ) -> dict[tuple, list[int]]:
        """Collect the key at each (stratum, bucket, rank), sorting only the target buckets."""
        rank = F.row_number().over(Window.partitionBy("tag", "bucket").orderBy("key"))
        ranked_df = self._in_buckets(positions_by_stratum, bits).withColumn(
            "rank", rank
        )
        boundary_df = ranked_df.filter(
            array_contains("wanted", array("bucket", "rank"))
        )
        return {
            (row.stratum, row.bucket, row.rank): row.key
            for row in boundary_df.collect()
        }


def allocate_proportionally(
    sizes: Mapping[Any, int], sample_size: int
) -> dict[Any, int]:
    """Allocate ``sample_size`` proportionally across strata using the largest remainder method.

    Ties go to the higher stratum value, with null sorting lowest.
    """
    total = sum(sizes.values())
    if total == 0:
        return dict.fromkeys(sizes, 0)
    allocations = {
        stratum: size * sample_size // total for stratum, size in sizes.items()
    }
    remainders = {
        stratum: size * sample_size % total for stratum, size in sizes.items()
    }
    ranked_strata = sorted(
        sizes, key=lambda s: (remainders[s], s is not None, s), reverse=True
    )
    for stratum in ranked_strata[: sample_size - sum(allocations.values())]:
        allocations[stratum] += 1
    return allocations


def compute_split_quotas(
    sizes: Mapping[Any, int], settings: SplitSettings
) -> dict[Any, SplitQuota]:
    """Reserve a holdout, then divide it into val and test. Holdout and test totals round up."""
    total = sum(sizes.values())
    holdout_fraction = settings.val_size + settings.test_size
    holdout_total = math.ceil(holdout_fraction * total)
    test_total = math.ceil(settings.test_size / holdout_fraction * holdout_total)
    train_sizes = allocate_proportionally(sizes, total - holdout_total)
    holdout_sizes = {
        stratum: sizes[stratum] - train_sizes[stratum] for stratum in sizes
    }
    val_sizes = allocate_proportionally(holdout_sizes, holdout_total - test_total)
    return {
        s: SplitQuota(train_sizes[s], val_sizes[s], holdout_sizes[s] - val_sizes[s])
        for s in sizes
    }


class SplitResult(NamedTuple):
    """A DataFrame with a ``split`` column, and the row count of each split."""

    rows: DataFrame
    sizes: dict[str, int]


def split_exact(
    df: DataFrame, ids: Sequence[str], settings: SplitSettings = SplitSettings()
) -> SplitResult:
    """Assign train, val and test splits of exact size. ``ids`` must uniquely identify each row.

    The split is stratified if ``settings.stratify`` is set and there is a ``label`` column.
    """
    stratum_col = "label" if settings.stratify and "label" in df.columns else None
    order = ShuffledOrder(df, ids, settings.seed, "split", stratum_col)
    quotas = compute_split_quotas(order.sizes, settings)
    split_index = order.part_number(
        {s: (q.train, q.train + q.val) for s, q in quotas.items()}
    )
    sizes = {
        name: sum(getattr(quota, name) for quota in quotas.values()) for name in SPLITS
    }
    return SplitResult(
        df.withColumn("split", get(lit(list(SPLITS)), split_index)), sizes
    )


def stable_split(
    ids: Sequence[str], settings: SplitSettings = SplitSettings()
) -> Column:
    """Assign splits by id hash alone. Proportions are approximate, but assignments never change."""
    normalized_hash = shiftrightunsigned(
        seeded_hash(ids, settings.seed, "split"), 11
    ) / float(1 << 53)
    return (
        when(normalized_hash < 1 - settings.val_size - settings.test_size, "train")
        .when(normalized_hash < 1 - settings.test_size, "val")
        .otherwise("test")
    )


class Sampler:
    """Draws samples without replacement. Each sample is a subset of every larger one."""

    def __init__(
        self, df: DataFrame, ids: Sequence[str], seed: int = SplitSettings.seed
    ) -> None:
        self._rows = df
        self._order = ShuffledOrder(df, ids, seed, "sample")
        self.population = sum(self._order.sizes.values())

    def draw(self, size: int) -> DataFrame:
        """Return exactly ``size`` rows, or all rows if there are fewer."""
        if size >= self.population:
            return self._rows
        cutoffs = dict.fromkeys(self._order.sizes, (size,))
        return self._rows.filter(self._order.part_number(cutoffs) == 0)

    def size_of(self, percent: int) -> int:
        """Return the sample size for ``percent`` of the population, rounded up."""
        return -(-self.population * percent // 100)
