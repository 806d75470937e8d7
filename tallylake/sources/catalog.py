"""Register Parquet directories as tables in the Spark catalog."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallylake.storage import qualify_path

_GENERATION_SUFFIX_PATTERN = re.compile(r"/generation-\d+$")


def publish_table(
    spark: SparkSession, name: str, path: str, partitioned: bool = False
) -> None:
    """Register a Parquet directory as an external table, or update its catalog entry.

    New columns and partitions are added in place: no files are rewritten and the table stays queryable. If the table
    points to another of its own ``generation-N`` directories, its location is updated to ``path``.
    """
    if spark.catalog.tableExists(name):
        location = (
            spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
            .filter("col_name = 'Location'")
            .first()
            .data_type
        )
        old_path = qualify_path(spark, location)
        new_path = qualify_path(spark, path)
        if _GENERATION_SUFFIX_PATTERN.sub(
            "", old_path
        ) != _GENERATION_SUFFIX_PATTERN.sub("", new_path):
            raise ValueError(
                f"the table {name} already stands for {location}, not for {path}"
            )
        if old_path != new_path:
            spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": new_path})
        existing_columns = set(spark.table(name).columns)
        file_schema = spark.read.option("mergeSchema", True).parquet(path).schema
        new_columns = StructType(
            [field for field in file_schema if field.name not in existing_columns]
        )
        if new_columns.fields:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_columns.toDDL()})")
    else:
        spark.catalog.createTable(
            name, qualify_path(spark, path), "parquet", mergeSchema="true"
        )
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
