"""Directory listings, marker files and scratch space on the cluster's shared file system."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession

from tallylake.functions.sql import Sql, named_columns


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the count and total size in bytes of the files at or under a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, raising ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.createNewFile(hadoop_path):
        raise FileExistsError(path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallylake-")
        file_system, hadoop_path = _resolve_hadoop_path(spark, checkpoint_dir)
        file_system.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named directory under the shared directory. It is deleted when the application exits."""
    path = f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to a scratch table. The result has truncated lineage and survives executor loss."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "stage"))


@contextmanager
def stage_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` for the duration of a ``with`` block, then delete the staged files."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, folder)
        file_system.delete(hadoop_path, True)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def stage_with_metrics(rows: DataFrame, **aggregates: Sql) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and compute the given aggregates in the same job."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, *named_columns(**aggregates)))
    return staged_df, observation.get


def stage_with_counts(
    rows: DataFrame, **conditions: Sql
) -> tuple[DataFrame, dict[str, int]]:
    """Stage ``rows`` and count how many meet each condition."""
    return stage_with_metrics(
        rows, **{name: f"count_if({sql})" for name, sql in conditions.items()}
    )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    null_exprs = (
        f"cast(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")
