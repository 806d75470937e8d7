"""Parse landed JSON lines into typed, validated records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallylake.functions.json_values import (
    UTC,
    cast_double,
    cast_integer,
    epoch_to_local_time,
    is_time_zone,
    json_members,
    json_text,
    mark_numbers,
    normalize_boolean,
    untyped_struct,
    valid_epoch,
    with_parsed_marked_json,
)
from tallylake.functions.sql import Sql, with_columns
from tallylake.operators.skew import lookup_join
from tallylake.schema import RecordLayout, fields

# Fields common to the records of all endpoints.
HEADER_FIELDS = fields(
    "id string, updated_at bigint, resource_version bigint, deleted boolean"
)
IS_ACCEPTED = "verdict = 'accepted'"

_MARKED_LINE_SQL = mark_numbers("line")
_CASTS_BY_TYPE = {
    "string": json_text,
    "bigint": cast_integer,
    "int": lambda text: cast_integer(text, "int"),
    "double": cast_double,
    "boolean": normalize_boolean,
    "array<string>": lambda variant: f"transform(try_cast({variant} AS array<string>), item -> {json_text('item')})",
    "timestamp_ntz": cast_integer,
}


def conform_to_schema(
    df: DataFrame,
    struct_column: str,
    schema: Mapping[str, str],
    keep: Sequence[Sql],
    timezone: Sql = UTC,
) -> DataFrame:
    """Select ``keep`` and the fields of the untyped ``struct_column``, cast to the types in ``schema``.

    Timestamp fields are parsed as epochs and converted to local time in ``timezone``. Invalid values become null, so
    every batch has the same schema regardless of the source data.
    """
    unsupported = {
        name: data_type
        for name, data_type in schema.items()
        if data_type not in _CASTS_BY_TYPE
    }
    if unsupported:
        raise ValueError(
            f"fields can be of the types {sorted(_CASTS_BY_TYPE)}, but got {unsupported}"
        )
    cast_exprs = {
        f"_{name}": _CASTS_BY_TYPE[data_type](f"{struct_column}.`{name}`")
        for name, data_type in schema.items()
    }
    select_exprs = [
        f"{epoch_to_local_time(f'`_{name}`', timezone) if data_type == 'timestamp_ntz' else f'`_{name}`'} AS `{name}`"
        for name, data_type in schema.items()
    ]
    return with_columns(df, **cast_exprs).selectExpr(*keep, *select_exprs)


def parse_record_headers(
    lines: DataFrame,
    keep: Sequence[str],
    extra_fields: Mapping[str, str] | None = None,
    marked_json: Sql = _MARKED_LINE_SQL,
) -> DataFrame:
    """Parse the id, update epoch, version number and tombstone flag from each line, for any endpoint.

    ``extra_fields`` are parsed in the same pass. ``marked_json`` is the line's text after ``mark_numbers``.
    """
    schema = {**HEADER_FIELDS, **(extra_fields or {})}
    parsed = with_parsed_marked_json(
        lines, "record", marked_json, untyped_struct(schema)
    )
    return with_columns(
        conform_to_schema(parsed, "record", schema, keep),
        updated_at=valid_epoch("updated_at"),
    )


def scan_landing_jsonl(
    lines: DataFrame, sites: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Parse each ``line`` once against the declared layout and record its validation status in ``verdict``.

    Adds the untyped ``record``, the site's ``timezone`` and, for accepted lines only, the version's ``id``,
    ``updated_at`` (site local time), ``updated_at_utc``, ``version_seq`` and the ``undeclared`` fields. Only rejected
    lines keep their raw text.
    """
    timezones = sites.filter(is_time_zone("timezone")).select("entity", "timezone")
    declared_fields = HEADER_FIELDS | layout.stored | layout.split_off
    marked = with_columns(
        lookup_join(lines, timezones, ["entity"]), _marked=_MARKED_LINE_SQL
    )
    parsed = with_parsed_marked_json(
        marked, "record", "_marked", untyped_struct(declared_fields)
    )
    parsed = with_columns(parsed, epoch=cast_integer("record.updated_at"))
    validated = with_columns(
        parsed,
        verdict=f"""CASE
            WHEN record IS NULL THEN 'malformed'
            WHEN timezone IS NULL THEN 'unknown_site'
            WHEN record.id IS NULL OR record.id = '' THEN 'missing_id'
            WHEN {valid_epoch("epoch")} IS NULL THEN 'bad_updated_at'
            ELSE 'accepted' END""",
    )
    version_exprs = {
        "id": json_text("record.id"),
        "updated_at": epoch_to_local_time("epoch", "timezone"),
        "updated_at_utc": epoch_to_local_time("epoch"),
        "version_seq": f"coalesce({cast_integer('record.resource_version')}, 0)",
        "undeclared": json_members(
            "_marked", besides=[*declared_fields, *layout.ignored]
        ),
    }
    accepted_exprs = {
        name: f"if({IS_ACCEPTED}, {sql}, NULL)" for name, sql in version_exprs.items()
    }
    return with_columns(
        validated, **accepted_exprs, line=f"if({IS_ACCEPTED}, NULL, line)"
    ).drop("epoch", "_marked")
