"""Evaluation metrics for scored rows with a ground-truth ``label`` and a ``margin``.

``confusion_counts`` aggregates the rows into four counts per group in one pass. The confusion
matrix, classification report and binary metrics are projections of those counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from newsift.functions import metrics
from newsift.functions.labels import is_labelled
from newsift.functions.scores import answer_columns, predicted_class, probability_real
from newsift.operators.ordering import top_k_per_group


def confusion_count_aggs() -> list[Column]:
    """Return the ``tp, fp, fn, tn`` aggregates, which ignore rows without a label or margin."""
    return [
        expr(f"count_if(label = {label} AND int(margin > 0) = {predicted}) AS {name}")
        for (label, predicted), name in metrics.CONFUSION_CELLS.items()
    ]


def confusion_counts(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp, fp, fn, tn`` for each group with at least one labelled, scored row."""
    return (
        scored_df.groupBy(*group_cols)
        .agg(*confusion_count_aggs())
        .filter(f"{metrics.ROW_COUNT} > 0")
    )


def _unpivot_counts(
    counts_df: DataFrame, row_exprs: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Unpivot each group's confusion counts into one row per entry in ``row_exprs``."""
    stack_expr = (
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(output_cols)})"
    )
    return counts_df.selectExpr("*", stack_expr).drop(*metrics.CONFUSION_CELLS.values())


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Return four ``label, prediction, row_count`` rows per group, including zero counts."""
    cell_exprs = [
        f"{label}, {predicted}, {name}"
        for (label, predicted), name in metrics.CONFUSION_CELLS.items()
    ]
    return _unpivot_counts(counts_df, cell_exprs, ["label", "prediction", "row_count"])


def class_report(counts_df: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per group, for both classes and both averages."""
    row_exprs = [
        f"'{name}', {', '.join(report_row)}"
        for name, report_row in metrics.REPORT.items()
    ]
    return _unpivot_counts(
        counts_df, row_exprs, ["class_name", *metrics.ReportRow._fields]
    )


def with_accuracy(counts_df: DataFrame) -> DataFrame:
    """Add ``row_count`` and ``accuracy``. Accuracy is null for empty groups."""
    metric_exprs = [
        f"{metrics.ROW_COUNT} AS row_count",
        f"{metrics.ACCURACY} AS accuracy",
    ]
    return counts_df.selectExpr("*", *metric_exprs)


def binary_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``row_count``, ``accuracy``, and the ``precision``, ``recall`` and ``f1`` of REAL."""
    real_metrics = metrics.REAL_LINE
    return with_accuracy(counts_df).selectExpr(
        "*",
        f"{real_metrics.precision} AS precision",
        f"{real_metrics.recall} AS recall",
        f"{real_metrics.f1} AS f1",
    )


def averaged_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``row_count``, ``accuracy``, ``macro_f1`` and ``weighted_f1``."""
    return with_accuracy(counts_df).selectExpr(
        "*",
        f"{metrics.MACRO_AVG_ROW.f1} AS macro_f1",
        f"{metrics.WEIGHTED_AVG_ROW.f1} AS weighted_f1",
    )


def mark_best(
    report_df: DataFrame, within: Sequence[str], measure: str, name: str
) -> DataFrame:
    """Flag each group's top row by ``measure`` as ``best``, breaking ties by ascending ``name``."""
    rank_window = Window.partitionBy(*within).orderBy(desc(measure), name)
    return report_df.withColumn("best", row_number().over(rank_window) == 1)


def model_agreement(scored_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """For each pair of models, count the rows that both, only one or neither predicts correctly.

    ``scored_df`` has a margin column named after each model. All pairs share one aggregation.
    """

    def build_pair_stats(name_a: str, name_b: str) -> Column:
        a_correct, b_correct = (
            predicted_class(col(name)) == col("label") for name in (name_a, name_b)
        )
        return struct(
            lit(name_a),
            lit(name_b),
            *(
                count_if(condition)
                for condition in (
                    a_correct & b_correct,
                    a_correct & ~b_correct,
                    ~a_correct & b_correct,
                    ~a_correct & ~b_correct,
                )
            ),
            avg((a_correct == b_correct).cast("int")),
        )

    pair_stats = array(
        *(build_pair_stats(*names) for names in combinations(sorted(model_names), 2))
    ).cast(
        "array<struct<model_a string, model_b string, both_right bigint, only_a_right bigint,"
        " only_b_right bigint, both_wrong bigint, agreement double>>"
    )
    return (
        scored_df.filter(is_labelled())
        .agg(pair_stats.alias("pairs"))
        .select(inline("pairs"))
        .filter(col("agreement").isNotNull())
    )


def with_pivoted_probabilities(
    df: DataFrame, scored_df: DataFrame, pivot_col: str, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add one REAL probability column per ``pivot_col`` value, null for unscored rows.

    ``output_cols`` maps each pivot value to its column name. All shared columns are join keys.
    """
    join_keys = [name for name in df.columns if name in scored_df.columns]
    probability_aggs = [
        F.max(when(col(pivot_col) == value, probability_real(col("margin")))).alias(
            output_col
        )
        for value, output_col in output_cols.items()
    ]
    return df.join(
        scored_df.groupBy(*join_keys).agg(*probability_aggs), join_keys, "left"
    )


def confident_errors(
    scored_df: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str], count: int
) -> DataFrame:
    """Return each group's ``count`` most confident misclassifications, ranked in ``place``."""
    misclassified_df = scored_df.withColumns(answer_columns(col("margin"))).filter(
        is_labelled() & (col("prediction") != col("label"))
    )
    # Round to nine decimals so that duplicate texts tie on score and are ordered by id.
    return top_k_per_group(
        misclassified_df, group_cols, [F.round("score", 9).desc(), *id_cols], count
    )
