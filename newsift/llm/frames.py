"""Spark helpers shared by the operators: adding columns and materializing intermediate results."""

from __future__ import annotations

import math
import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsift.errors import SettingsError
from newsift.llm.kernels.memory import reuse_freed_memory
from newsift.llm.kernels.texts import batches
from newsift.session import session_options
from newsift.sources.parquet import read_table
from newsift.sources.scratch import create_scratch_folder, temporary_folder

# A step's shuffle files are no longer needed once its output is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def require(condition: bool, message: str) -> None:
    """Raise ``SettingsError`` if a parameter check fails."""
    if not condition:
        raise SettingsError(message)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, keeping its name, so even invalid UTF-8 can reach a kernel."""
    return col(column).cast("string").cast("binary").alias(column)


def with_text_columns(
    df: DataFrame,
    output_ddl: str,
    compute: Callable[[pa.Array], Sequence[object]],
    source: Column | None = None,
) -> DataFrame:
    """Add the ``output_ddl`` columns by applying ``compute`` to small batches, without a shuffle.

    Only ``text`` (or ``source``, if given) is sent to Python; the other columns stay in the JVM.
    """
    schema = arrow_schema(output_ddl)

    def compute_batches(texts: pa.Array) -> pa.Array:
        reuse_freed_memory()
        results = [
            pa.record_batch(list(compute(texts[batch])), schema)
            for batch in batches(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in results])

    texts = to_utf8_bytes() if source is None else source.cast("binary")
    udf_result = arrow_udf(compute_batches, StructType.fromDDL(output_ddl))(texts)
    passthrough_cols = [
        col(f"`{name.replace('`', '``')}`") for name in df.drop(*schema.names).columns
    ]
    # The generator blocks predicate pushdown, which would otherwise evaluate the UDF twice.
    return df.select(*passthrough_cols, inline(array(udf_result)))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, pickling its class by value."""

    class ByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(ByValue())


def shard_count(spark: SparkSession, total: int, max_per_shard: int) -> int:
    """Return the shard count for ``total`` units, splitting small inputs further for parallelism."""
    min_shards = min(
        spark.sparkContext.defaultParallelism, math.ceil(32 * total / max_per_shard)
    )
    return max(1, math.ceil(total / max_per_shard), min_shards)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a new shared scratch folder and read it back to avoid recomputation."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, purpose))


@contextmanager
def temp_materializer(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with temporary_folder(spark, purpose) as folder:
        yield lambda df: _write_and_reload(df, folder)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    with session_options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return read_table(df.sparkSession, path, df.schema)
