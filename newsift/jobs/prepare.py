"""Build and write train, val and test splits from raw labelled files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, struct, when

from newsift.errors import InputError
from newsift.operators.corpus import is_complete, is_quarantined
from newsift.operators.sampling import Sampler, split_exact
from newsift.session import run_concurrently
from newsift.settings import SplitSettings
from newsift.sources import files
from newsift.sources.corpora import RECORD_NUMBER_COLUMN, CorpusSource
from newsift.sources.parquet import write_table
from newsift.sources.positions import SOURCE_POSITION_COLUMN, assign_record_numbers
from newsift.sources.scratch import temporary_folder
from newsift.sources.split_store import write_splits

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PrepareResult:
    """Input row counts by outcome, plus the persisted dropped and quarantined rows.

    ``counts`` has ``train``, ``val``, ``test``, ``dropped``, ``quarantined`` and ``not_drawn``.
    """

    counts: dict[str, int]
    dropped: DataFrame
    quarantined: DataFrame


def _count_rows(df: DataFrame, ids: Sequence[str]) -> tuple[int, int]:
    """Count valid and quarantined rows. Raise if the valid rows contain duplicate ids."""
    distinct_ids = count_distinct(when(~is_quarantined(), struct(*ids)))
    valid, quarantined, distinct = df.agg(
        count_if(~is_quarantined()), count_if(is_quarantined()), distinct_ids
    ).first()
    if distinct < valid:
        raise InputError(
            f"{valid - distinct} rows repeat an id in {list(ids)}: name no id column"
        )
    return valid, quarantined


def prepare(
    spark: SparkSession,
    source: CorpusSource,
    folder: str,
    settings: SplitSettings = SplitSettings(),
) -> PrepareResult:
    """Write ``splits``, ``dropped``, ``quarantine`` and ``report.json``, overwriting old output.

    Malformed records and invalid labels are quarantined, and the rest are sampled down to
    ``max_samples``, if set. Rows missing a text or a label are dropped after sampling, so fewer
    than ``max_samples`` rows may remain.

    The CSV is parsed once into a staging table, so later passes read only the columns they need.
    """
    with temporary_folder(spark, "prepare") as staging:
        parsed_df = source.load(spark, staging).withColumn("complete", is_complete())
        staged_df = write_table(parsed_df, f"{staging}/rows")
        if SOURCE_POSITION_COLUMN in staged_df.columns:
            staged_df = assign_record_numbers(staged_df, RECORD_NUMBER_COLUMN)
        sampled_df = staged_df.filter(~is_quarantined())
        if settings.max_samples:
            sampled_df = Sampler(sampled_df, source.ids, settings.seed).draw(
                settings.max_samples
            )
        planning_jobs = [
            lambda: _count_rows(staged_df, source.ids),
            lambda: split_exact(sampled_df.filter("complete"), source.ids, settings),
        ]
        (valid_count, quarantined_count), split = run_concurrently(spark, planning_jobs)

        incomplete_df = sampled_df.filter(~col("complete")).drop(
            "complete", "problem", "raw_record"
        )
        invalid_df = staged_df.filter(is_quarantined()).drop("complete")
        writes = [
            lambda: write_splits(split.rows, source.ids, folder),
            lambda: write_table(incomplete_df, f"{folder}/dropped"),
            lambda: write_table(invalid_df, f"{folder}/quarantine"),
        ]
        _, dropped_df, quarantined_df = run_concurrently(spark, writes)

    sampled_count = min(valid_count, settings.max_samples or valid_count)
    counts = {
        **split.sizes,
        "dropped": sampled_count - sum(split.sizes.values()),
        "quarantined": quarantined_count,
        "not_drawn": valid_count - sampled_count,
    }
    files.write_json(spark, f"{folder}/report.json", counts)
    log.info("prepared %s: %s", folder, counts)
    return PrepareResult(counts, dropped_df, quarantined_df)
