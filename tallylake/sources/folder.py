"""Read billing tables from an input folder, where each is a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallylake.functions.sql import with_columns, union_all
from tallylake.operators.rates import unpivot_fx_rates
from tallylake.schema import (
    ADDON_FIELDS,
    ADDON_DEDUP_COLUMNS,
    ADDRESS_FIELDS,
    CATALOG_FIELDS,
    COUPON_FIELDS,
    COUPON_DEDUP_COLUMNS,
    CURSOR_FIELDS,
    CUSTOMER_FIELDS,
    SUBSCRIPTION_FIELDS,
    VERSION_FIELDS,
    Fields,
    to_ddl,
    fields,
)
from tallylake.storage import get_file_count_and_size, list_names

# Input table names for each raw log and for each endpoint's landed lines.
LOG_TABLES = {
    "subscriptions": "subscription_log",
    "addons": "addon_log",
    "coupons": "coupon_log",
    "customers": "customer_log",
    "billing_address": "address_log",
}
LINE_TABLES = {"subscriptions": "subscription_lines", "customers": "customer_lines"}

# Repartition expression for each JSON text table. Adjacent rows are colocated because they land in the same directory.
_JSON_TABLES = {
    **dict.fromkeys(("api_pages", "coupon_pages"), "page_id >> 4"),
    **dict.fromkeys(LINE_TABLES.values(), "line_id >> 7"),
}
_MIN_JSON_BYTES_PER_TASK = 128 << 10
_SPLIT_BYTES = 128 << 20

_PARENT_LOG_FIELDS = (
    fields("entity string, id string")
    | VERSION_FIELDS
    | fields("loaded_at timestamp_ntz")
)
_LINE_FIELDS = fields(
    "line_id bigint, entity string, file_name string, landed_at timestamp_ntz, line string"
)
_PAGE_FIELDS = fields("""
    page_id bigint, run_id bigint, entity string, endpoint string, fetched_at timestamp_ntz, request_offset string,
    body string
""")


def _child_log_fields(parent_id_column: str) -> Fields:
    return fields(
        f"entity string, {parent_id_column} string, updated_at_utc timestamp_ntz, version_seq bigint, loaded_at timestamp_ntz"
    )


INPUT_TABLES = {
    "subscription_log": _PARENT_LOG_FIELDS | SUBSCRIPTION_FIELDS,
    "addon_log": _child_log_fields("subscription_id")
    | {name: ADDON_FIELDS[name] for name in ADDON_DEDUP_COLUMNS},
    "coupon_log": _child_log_fields("subscription_id")
    | {name: COUPON_FIELDS[name] for name in COUPON_DEDUP_COLUMNS},
    "customer_log": _PARENT_LOG_FIELDS | CUSTOMER_FIELDS,
    "address_log": _child_log_fields("customer_id") | ADDRESS_FIELDS,
    "subscription_lines": _LINE_FIELDS,
    "customer_lines": _LINE_FIELDS,
    "api_pages": _PAGE_FIELDS,
    "coupon_pages": _PAGE_FIELDS,
    "fx_payloads": fields("payload_id bigint, fetched_at timestamp_ntz, body string"),
    "coupon_catalog": CATALOG_FIELDS,
    "billing_sites": fields("entity string, timezone string"),
    "download_cursors": CURSOR_FIELDS,
}

# The raw logs by table name, plus the exchange-rate quotes as ``fx_rates``. A plain dict also works.
History = Mapping[str, DataFrame]


class LazyHistory(History):
    """A history that opens a table on each access, so a job reads only the tables it needs and gets fresh data."""

    def __init__(self, readers: Mapping[str, Callable[[], DataFrame]]) -> None:
        self._readers = readers

    def __getitem__(self, name: str) -> DataFrame:
        return self._readers[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._readers)

    def __len__(self) -> int:
        return len(self._readers)


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    JSON compresses well and is slow to parse, so a few modest files would leave most cores idle. JSON text tables are
    repartitioned to increase parallelism, unless they have enough files or are large enough for Spark to split.
    """
    path = table_path(folder, name)
    df = spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(path)
    if name in _JSON_TABLES:
        parallelism = spark.sparkContext.defaultParallelism
        num_files, total_bytes = get_file_count_and_size(spark, path)
        num_partitions = min(parallelism, total_bytes // _MIN_JSON_BYTES_PER_TASK)
        if num_files < num_partitions and total_bytes < parallelism * _SPLIT_BYTES:
            return df.repartition(num_partitions, expr(_JSON_TABLES[name]))
    return df


def read_optional_table(
    spark: SparkSession, folder: str, name: str
) -> DataFrame | None:
    return (
        read_table(spark, folder, name)
        if f"{name}.parquet" in list_names(spark, folder)
        else None
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Union the landed lines of all endpoints, adding an ``endpoint`` column to identify the source."""
    return union_all(
        with_columns(read_table(spark, folder, table), endpoint=f"'{endpoint}'")
        for endpoint, table in LINE_TABLES.items()
    )


def read_history(spark: SparkSession, folder: str) -> History:
    readers = {
        name: partial(read_table, spark, folder, table)
        for name, table in LOG_TABLES.items()
    }
    return LazyHistory(
        {
            **readers,
            "fx_rates": lambda: unpivot_fx_rates(
                read_table(spark, folder, "fx_payloads")
            ),
        }
    )
