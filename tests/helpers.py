"""Utilities shared across test modules."""

import json
from operator import itemgetter
from pathlib import Path

from pyspark.sql.functions import col

from newsift.session import create_small_dataframe


def evaluate_expression(spark, column_fn, values, value_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = create_small_dataframe(
        spark, enumerate(values), f"place int, value {value_type}"
    )
    results = df.select("place", column_fn(col("value"))).collect()
    return [result for _, result in sorted(results)]


def index_by_key(df, *keys):
    """Collect rows into a dict indexed by key, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {itemgetter(*keys)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_json(path):
    return json.loads(Path(path).read_text())
