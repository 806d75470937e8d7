"""Helpers for starting streaming queries and reading growing or static tables as streams."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallylake.schema import to_ddl
from tallylake.sources.folder import INPUT_TABLES, read_table, table_path
from tallylake.storage import get_file_count_and_size, create_scratch_folder

REPLAY_BATCHES = 3
_MIN_ROWS_PER_FILE = 4096


def start(
    stream_df: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch, numbered from 1. An interrupted batch is replayed unchanged.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If unset, the query processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: batch_handler(batch_df, batch_id + 1)
    ).start()


def read_table_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table directory as a stream of its existing and newly added files."""
    return spark.readStream.schema(to_ddl(INPUT_TABLES[table_name])).parquet(
        table_path(folder, table_name)
    )


def replay_rows(
    df: DataFrame, num_batches: int = REPLAY_BATCHES, file_format: str = "parquet"
) -> DataFrame:
    """Copy ``df`` to a scratch directory and replay it as a file stream of about ``num_batches`` micro-batches."""
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark, 'replay')}/rows"
    rows_per_batch = ceil(df.count() / num_batches)
    rows_per_file = max(
        ceil(rows_per_batch / spark.sparkContext.defaultParallelism),
        min(rows_per_batch, _MIN_ROWS_PER_FILE),
    )
    df.write.option("maxRecordsPerFile", rows_per_file).format(file_format).save(folder)
    return _read_file_stream(spark, folder, df.schema, num_batches, file_format)


def replay_table(
    spark: SparkSession, folder: str, table_name: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an input table as a stream, reading it in place unless it has too few files for ``num_batches``."""
    df = read_table(spark, folder, table_name)
    path = table_path(folder, table_name)
    file_count, _ = get_file_count_and_size(spark, path)
    return (
        _read_file_stream(spark, path, df.schema, num_batches, "parquet")
        if file_count > num_batches
        else replay_rows(df, num_batches)
    )


def _read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    num_batches: int,
    file_format: str,
) -> DataFrame:
    file_count, _ = get_file_count_and_size(spark, folder)
    data_file_count = file_count - 1  # Exclude the _SUCCESS marker.
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max(1, ceil(data_file_count / num_batches))
    )
    return reader.load(folder, file_format)
