"""Helpers for building small input tables. All test data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallylake.schema import fields
from tallylake.sources.folder import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
SITES = [
    {"entity": "eu", "timezone": "Europe/Amsterdam"},
    {"entity": "us", "timezone": "America/New_York"},
    {"entity": "lost", "timezone": "Atlantis/Harbour"},
]


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_arrow_table(columns: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows. Missing columns are null, and timestamps may be ISO strings."""
    ts_columns = [name for name, dtype in columns.items() if dtype == "timestamp_ntz"]
    parsed = [
        {
            **row,
            **{
                name: parse_timestamp(row[name])
                for name in ts_columns
                if isinstance(row.get(name), str)
            },
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        parsed,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    columns = fields(schema_ddl)
    return spark.createDataFrame(
        create_arrow_table(columns, (dict(zip(columns, row)) for row in rows)),
        schema_ddl,
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    schema_ddl = ", ".join(map(" ".join, INPUT_TABLES[name].items()))
    return spark.createDataFrame(
        create_arrow_table(INPUT_TABLES[name], rows), schema_ddl
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to the folder as Parquet. Omitted tables are written empty."""
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as plain values for a single column."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def version(ts: str, **columns: object) -> dict:
    timestamps = dict.fromkeys(("updated_at", "updated_at_utc", "loaded_at"), ts)
    return {"entity": "eu", "version_seq": 0, **timestamps, **columns}


def make_subscription(name: str, ts: str, **columns: object) -> dict:
    """Build a subscription row. Defaults to an active 10 EUR monthly plan whose term covers 2020 and 2021."""
    defaults = {
        "id": name,
        "customer_id": f"owner of {name}",
        "status": "active",
        "plan_id": "basic",
        "plan_amount": 1000,
        "currency_code": "EUR",
        "billing_period": 1,
        "billing_period_unit": "month",
        "started_at": "2019-01-01",
        "current_term_start": "2020-01-01",
        "current_term_end": "2022-01-01",
        "deleted": False,
    }
    return version(ts, **(defaults | columns))


def make_landing_lines(
    *records: object, entity: str = "eu", first_id: int = 0
) -> list[dict]:
    """Build landing table rows. Dicts are serialized to JSON, and any other value is used as the raw line."""
    lines = (
        json.dumps(record) if isinstance(record, dict) else record for record in records
    )
    metadata = {
        "entity": entity,
        "file_name": "batch.json",
        "landed_at": "2021-12-01 06:00",
    }
    return [
        {"line_id": line_id, "line": line, **metadata}
        for line_id, line in enumerate(lines, first_id)
    ]


def make_api_page(
    page_number: int,
    records: Iterable[Mapping],
    endpoint: str = "subscriptions",
    **columns: object,
) -> dict:
    body = json.dumps({"list": [{endpoint[:-1]: record} for record in records]})
    defaults = {
        "run_id": page_number,
        "entity": "eu",
        "fetched_at": "2021-02-10 06:00",
        "request_offset": "",
        "body": body,
    }
    return {"page_id": page_number, "endpoint": endpoint, **defaults, **columns}


def make_fx_payload(
    payload_id: int, rate_date: str, base: str = "EUR", **rates: float | None
) -> dict:
    body = json.dumps({"base": base, "date": rate_date, "rates": rates})
    return {"payload_id": payload_id, "fetched_at": "2021-12-01", "body": body}
