"""Read a raw table with schema drift across its files, as produced by a loader that infers the schema per batch.

Spark cannot read a column that is ``bigint`` in one file and ``double`` in another, with or without schema
merging. Files are therefore grouped by footer schema, and each group is read with its own schema and then cast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote, urlsplit

import pandas as pd
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_schema
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5, pandas_udf

from tallylake.functions.json_values import (
    cast_integer,
    epoch_to_local_time,
    normalize_boolean,
)
from tallylake.functions.sql import Sql, with_columns, named_columns, union_all
from tallylake.operators.skew import lookup_join
from tallylake.storage import create_empty_df, stage


def group_paths_by_schema(spark: SparkSession, path: str) -> list[list[str]]:
    """Group paths by Parquet schema, using one path per single-schema leaf directory and file paths otherwise.

    Footers are read and compared on the executors, so file names in uniform directories are never collected.
    """

    @pandas_udf("string")
    def read_footer_schema(uris: pd.Series) -> pd.Series:
        first_uri = urlsplit(uris.iloc[0])
        scheme = "s3" if first_uri.scheme == "s3a" else first_uri.scheme
        file_system, root = FileSystem.from_uri(f"{scheme}://{first_uri.netloc}/")
        paths = (root.rstrip("/") + unquote(urlsplit(uri).path) for uri in uris)
        schemas = (
            read_schema(file_path, filesystem=file_system) for file_path in paths
        )
        return pd.Series(
            [
                str(sorted((field.name, str(field.type)) for field in schema))
                for schema in schemas
            ]
        )

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    schema_hash = md5(read_footer_schema("_metadata.file_path")).alias("schema")
    files_df = stage(
        files_df.select(
            "path",
            schema_hash,
            *named_columns(folder="regexp_replace(path, '/[^/]*$', '')"),
        )
    )
    # Spark reads a directory together with its subdirectories, so each file also counts toward all of its ancestors.
    ancestors = "transform(split(folder, '/'), (name, depth) -> substring_index(folder, '/', depth + 1))"
    by_ancestor = with_columns(files_df, within=f"explode({ancestors})").groupBy(
        "within"
    )
    folders_df = by_ancestor.agg(
        *named_columns(
            is_uniform="min(schema) = max(schema) AND every(within = folder)"
        )
    )
    flagged_df = lookup_join(
        files_df, folders_df.withColumnRenamed("within", "folder"), ["folder"]
    )
    paths_df = flagged_df.selectExpr(
        "schema", "if(is_uniform, folder, path) AS path"
    ).distinct()
    paths_by_schema = defaultdict(list)
    for row in paths_df.collect():
        paths_by_schema[row.schema].append(row.path)
    return list(paths_by_schema.values())


def _coerce_column(name: str, source_type: str | None, target_type: str) -> Sql:
    column = f"`{name}`"
    if source_type is None:
        return "false" if name == "deleted" else f"cast(NULL AS {target_type})"
    if target_type == "boolean":
        return normalize_boolean(f"cast({column} AS string)")
    if source_type == "string" and target_type in ("int", "bigint"):
        return cast_integer(column, target_type)
    if target_type == "timestamp_ntz" and source_type in ("int", "bigint", "double"):
        return epoch_to_local_time(f"try_cast({column} AS bigint)")
    if target_type == "string" and source_type.startswith(("array", "struct", "map")):
        return f"to_json({column})"
    return f"try_cast({column} AS {target_type})"


def scan_raw_parquet(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    partition_by: Sequence[str] = ("entity",),
) -> DataFrame:
    """Read all files under ``path`` into one DataFrame, coerced to the schema in ``columns``.

    Missing columns and values that cannot be cast become null, except that a missing ``deleted`` defaults to false.
    Numbers in timestamp columns are interpreted as UTC epoch times.
    """
    dfs = []
    for paths in group_paths_by_schema(spark, path):
        schema = spark.read.parquet(paths[0]).drop(*partition_by).schema
        for name in partition_by:
            schema = schema.add(name, "string")
        df = spark.read.schema(schema).option("basePath", path).parquet(*paths)
        source_types = dict(df.dtypes)
        cast_exprs = {
            name: _coerce_column(name, source_types.get(name), dtype)
            for name, dtype in columns.items()
        }
        dfs.append(df.select(*named_columns(**cast_exprs)))
    return union_all(dfs) if dfs else create_empty_df(spark, columns)
