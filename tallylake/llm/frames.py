"""Shared DataFrame utilities: Arrow UDF columns, size-limited model broadcasts and samples, and running totals."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.functions.sql import Sql, with_columns, named_columns
from tallylake.llm.arrays import BLOCK_BYTES, block_slices
from tallylake.operators.skew import lookup_join
from tallylake.storage import stage

MAX_MODEL_BYTES = 128 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20
# By default Parquet checks the page size only after 100 rows, which here could be hundreds of megabytes.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets it. Each batch is copied several times off-heap."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``func`` is called once per task. It receives ``input_col`` in blocks that never split a value, and yields one
    array per output column for each block. Only ``input_col`` is transferred out of the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        blocks = (
            batch[block_slice]
            for batch in batches
            for block_slice in block_slices(batch, block_bytes)
        )
        for columns in func(blocks):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        pa.default_memory_pool().release_unused()

    # Marked non-deterministic only so that a downstream filter on an output column does not evaluate the UDF twice.
    struct_col = f"_{uuid4().hex}"
    result_df = df.withColumn(
        struct_col, compute_columns.asNondeterministic()(input_col)
    )
    return result_df.withColumns(
        {name: col(struct_col)[name] for name in output_schema.names}
    ).drop(struct_col)


def share[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Check a model's serialized size, broadcast it, and return a getter for tasks to call."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {len(payload)} bytes is too large to broadcast; fit it with lower bounds"
        )
    broadcast = spark.sparkContext.broadcast(payload)
    cache = []

    def get_model() -> T:
        if not cache:
            cache.append(pickle.loads(broadcast.value))
        return cache[0]

    return get_model


def in_fold(num_folds: int, fold: int, key: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``num_folds``, equals ``fold``. Null for a null key."""
    return crc32(col(key).cast("string")) % num_folds == fold


def dedupe_by_doc_id(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep one row per non-null ``doc_id`` and select ``columns`` (default: all), which do not affect the row chosen."""
    tiebreak_col = f"_{uuid4().hex}"
    content_hash = xxhash64(
        *(name for name in ("text", "source", "lang") if name in docs.columns)
    )
    hashed_df = docs.where("doc_id IS NOT NULL").select(
        *(columns or "*"), content_hash.alias(tiebreak_col)
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(tiebreak_col))
    return (
        hashed_df.withColumn(tiebreak_col, row_number)
        .where(col(tiebreak_col) == 1)
        .drop(tiebreak_col)
    )


def bounded_sample(df: DataFrame, limit: int, per: Sql = "0") -> DataFrame:
    """Sample up to ``limit`` distinct rows for each value of ``per``, taking those with the lowest ``doc_id`` hashes.

    Rows are prefiltered by a hash threshold derived from group counts, so only about ``2 * limit`` per group are sorted.
    """
    candidates = stage(
        with_columns(
            df.distinct(), _group=per, _draw="(xxhash64(doc_id) >>> 11) / pow(2, 53)"
        )
    )
    rates = candidates.groupBy("_group").agg(
        *named_columns(_rate=f"{2 * limit + 100} / count(*)")
    )
    prefiltered = lookup_join(candidates, rates, ["_group"], "inner").where(
        "_draw < _rate"
    )
    ranked = with_columns(
        prefiltered,
        _place="row_number() OVER (PARTITION BY _group ORDER BY _draw, doc_id)",
    )
    return stage(ranked.where(f"_place <= {limit}").select(df.columns))


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **exprs: Sql
) -> DataFrame:
    """Add a column per keyword with the sum of its expression over all preceding rows, sorted by ``order_by``.

    Rows are range-partitioned. Only the per-partition totals are processed in a single task and then broadcast.
    """
    partitioned = stage(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )

    def sum_preceding(expr: Sql, window: Window) -> Column:
        return coalesce(
            F.sum(F.expr(expr)).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    totals = partitioned.groupBy("_range").agg(
        *named_columns(**{name: f"sum({expr})" for name, expr in exprs.items()})
    )
    offsets = totals.select(
        "_range",
        *(sum_preceding(name, Window.orderBy("_range")).alias(name) for name in exprs),
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    prefix_sums = {
        name: col(name) + sum_preceding(expr, partition_window)
        for name, expr in exprs.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(prefix_sums)
        .drop("_range")
    )


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` bucketed by ``key``. Spark only buckets named tables, so one is created and then dropped."""
    table_name = f"bucketed_{uuid4().hex}"
    df.write.bucketBy(buckets, key).saveAsTable(
        table_name, "parquet", path=path, **_LARGE_ROW_WRITE_OPTIONS
    )
    df.sparkSession.sql(f"DROP TABLE {table_name}")


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed`` with its bucketing, so grouping or joining on ``key`` does not shuffle it."""
    table_name = f"bucketed_{uuid4().hex}"
    storage_clause = f"USING parquet CLUSTERED BY ({key}) INTO {buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) {storage_clause} LOCATION :path",
        {"path": path},
    )
    df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return df


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup at the end of each query. Intended for a series of steps that stage their results."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)
