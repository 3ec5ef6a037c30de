"""Read and write accuracy, classification reports and confusion matrices as nested JSON."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    from_json,
    lit,
    map_from_entries,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    url_decode,
    url_encode,
)

from newsift.functions.metrics import ACCURACY, CONFUSION_CELLS, REPORT
from newsift.sources import files

# The keys in each row of a classification report.
METRIC_NAMES = ("precision", "recall", "f1-score", "support")

_REPORT_ROW_TYPE = (
    f"struct<{', '.join(f'`{metric}` double' for metric in METRIC_NAMES)}>"
)
_REPORT_FIELDS = ", ".join(f"`{row_name}` {_REPORT_ROW_TYPE}" for row_name in REPORT)
DOCUMENT_SCHEMA = (
    f"map<string, struct<accuracy double, report struct<accuracy double, {_REPORT_FIELDS}>,"
    " confusion_matrix array<array<bigint>>>>"
)


def _build_struct_sql(fields: Mapping[str, str]) -> str:
    return (
        f"struct({', '.join(f'{expr} AS `{name}`' for name, expr in fields.items())})"
    )


def _build_report_json(key: str, with_matrix: bool) -> Column:
    """Build an expression that aggregates confusion counts into a JSON object keyed by ``key``."""
    report_rows = {
        name: _build_struct_sql(dict(zip(METRIC_NAMES, exprs)))
        for name, exprs in REPORT.items()
    }
    entry = {
        "accuracy": ACCURACY,
        "report": _build_struct_sql({"accuracy": ACCURACY, **report_rows}),
    }
    if with_matrix:
        entry["confusion_matrix"] = "array(array(tn, fp), array(fn, tp))"
    entries = sort_array(collect_list(struct(key, F.expr(_build_struct_sql(entry)))))
    return to_json(map_from_entries(entries))


def write_report(
    counts_df: DataFrame, key: str, path: str, with_matrix: bool = True
) -> dict[str, Any]:
    """Write one JSON report from the confusion counts of a few splits or models, and return it."""
    report = json.loads(counts_df.agg(_build_report_json(key, with_matrix)).first()[0])
    files.write_json(counts_df.sparkSession, path, report)
    return report


def write_run_reports(counts_df: DataFrame, directory: str) -> None:
    """Write one JSON report per ``run_name``, keyed by ``split``, overwriting existing reports."""
    # Every run name, including an empty one, must map to a valid partition directory name.
    partition_value = concat(url_encode("run_name"), lit(".json"))
    reports_df = counts_df.groupBy(partition_value.alias("run")).agg(
        _build_report_json("split", with_matrix=True)
    )
    with files.staged_overwrite(
        counts_df.sparkSession, f"{directory}/metrics"
    ) as staging_path:
        reports_df.write.partitionBy("run").text(staging_path)


def _iter_metric_paths() -> Iterator[tuple[str, str]]:
    """Yield the path of each metric in a report entry and the SQL expression that selects it."""
    yield "accuracy", "entry.accuracy"
    yield "report/accuracy", "entry.report.accuracy"
    for row_name in REPORT:
        for metric in METRIC_NAMES:
            yield f"report/{row_name}/{metric}", f"entry.report.`{row_name}`.`{metric}`"
    for actual, predicted in sorted(CONFUSION_CELLS):
        yield f"confusion_matrix/{actual}/{predicted}", f"entry.confusion_matrix[{actual}][{predicted}]"


def read_run_reports(spark: SparkSession, directory: str) -> DataFrame:
    """Read the saved reports as one row per metric: ``run_name, split, path, metric_value``."""
    map_args = ", ".join(f"'{path}', {expr}" for path, expr in _iter_metric_paths())
    reports_df = spark.read.text(f"{directory}/metrics")
    # With no reports there are no partition directories, so the ``run`` column is missing.
    partition_value = col("run") if "run" in reports_df.columns else lit("")
    return reports_df.select(
        url_decode(regexp_replace(partition_value, r"\.json\z", "")).alias("run_name"),
        explode(from_json("value", DOCUMENT_SCHEMA)).alias("split", "entry"),
    ).selectExpr(
        "run_name", "split", f"explode(map({map_args})) AS (path, metric_value)"
    )
