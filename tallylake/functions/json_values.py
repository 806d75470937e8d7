"""Helpers for parsing and casting loosely typed JSON.

The billing source writes ``1633046400.0`` for an epoch, ``"12"`` for a number and ``1.0`` for a boolean. Scalars are
therefore parsed as strings and cast individually, so an invalid value becomes null without affecting other fields.
Nested fields are parsed as variants, which distinguish an array from a string that only looks like one.

Spark's parsers would normalise ``1.50`` to ``1.5``. To preserve the source formatting, numbers other than plain
integers are converted to marker-prefixed strings before parsing, and the helpers here strip the marker afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame

from tallylake.functions.sql import Sql, with_columns
from tallylake.schema import to_ddl

# Maximum absolute value of a valid epoch, in seconds. Millisecond timestamps fall outside this range.
MAX_EPOCH = 9223372036
UTC = "'UTC'"

# U+FDD0 is a Unicode noncharacter reserved for internal use, so it does not occur in source data.
_NUMBER_MARKER = "\ufdd0#"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER = r"(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NUMBER_TO_MARK = rf'\G((?:[^"\d-]++|{_JSON_STRING}|{_PLAIN_INTEGER})*+)({_JSON_NUMBER})(?=\s*[,\]}}])'
# Captures the sign with the first 19 significant digits (the most that fit in 64 bits), and the exponent.
_NUMERIC_TEXT = (
    r" *([+-]?(?=\.?\d)(?>0*\.0*\d{0,19}|\d+(?:\.\d{0,18})?))\d*([eE][+-]?\d{1,3})? *"
)
# Random key that prevents input from breaking out of the JSON wrapper it is parsed in.
_SENTINEL = uuid4().hex
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"


def untyped_struct(fields: Mapping[str, str]) -> str:
    """Return the struct type used to parse an object before casting: string for scalars, variant for nested values."""
    nested_types = ("variant", "array<string>")
    return f"struct<{to_ddl({name: 'variant' if data_type in nested_types else 'string' for name, data_type in fields.items()})}>"


def with_parsed_json(
    df: DataFrame, output_col: str, text: Sql, data_type: str
) -> DataFrame:
    """Parse ``text`` into ``output_col``, which is null unless the text is exactly one JSON value of ``data_type``."""
    return with_parsed_marked_json(df, output_col, mark_numbers(text), data_type)


def with_parsed_marked_json(
    df: DataFrame, output_col: str, marked_json: Sql, data_type: str
) -> DataFrame:
    """Like ``with_parsed_json``, but for text already processed by ``mark_numbers``.

    Duplicate object keys resolve to the last value, which Spark only allows through a session config. Spark also
    stops parsing after the first value, so the text is wrapped in an array followed by a sentinel key to detect
    trailing content. A single-row generator stops the optimizer from inlining the parse into every downstream filter.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = f"""concat('{{"lists":{{"items":[', {marked_json}, '],"{_SENTINEL}":null}}}}')"""
    parsed = f"from_json({wrapped}, 'lists map<string, array<{data_type}>>, corrupt string', {_STRICT_JSON_OPTIONS})"
    is_well_formed = (
        f"json.corrupt IS NULL AND map_keys(json.lists) = array('items', '{_SENTINEL}')"
    )
    single_value = f"if({is_well_formed} AND size(json.lists.items) = 1, json.lists.items[0], NULL)"
    return with_columns(
        df,
        **{
            output_col: f"explode_outer(transform(array({parsed}), json -> {single_value}))"
        },
    )


def mark_numbers(json: Sql) -> Sql:
    """Convert all JSON numbers except plain integers to marker-prefixed strings. ``json_text`` reverses this."""
    return f"""regexp_replace({json}, r'{_NEXT_NUMBER_TO_MARK}', '$1"{_NUMBER_MARKER}$2"')"""


def json_members(marked_json: Sql, besides: Iterable[str]) -> Sql:
    """Return the ``field``, ``json_type`` and ``value`` of each non-null object member not listed in ``besides``.

    The input must be a valid JSON object processed by ``mark_numbers``. Listing keys is cheap, so only objects with
    extra keys are parsed again.
    """
    known_keys = ", ".join(map(repr, besides))
    members = (
        f"map_entries(try_cast(try_parse_json({marked_json}) AS map<string, variant>))"
    )
    extra_members = f"filter({members}, member -> NOT (member.key IN ({known_keys}) OR is_variant_null(member.value)))"
    value_type = json_type("member.value")
    value = json_text("string(member.value)")
    member_structs = f"transform({extra_members}, member -> struct(member.key AS field, {value_type} AS json_type, {value} AS value))"
    return f"if(exists(json_object_keys({marked_json}), key -> key NOT IN ({known_keys})), {member_structs}, NULL)"


def json_text(parsed: Sql) -> Sql:
    """Strip number markers from a value parsed as a string, restoring the source's number formatting."""
    restored = f"""regexp_replace({parsed}, '(?:^|"){_NUMBER_MARKER}([^"]*)"?', '$1')"""
    return f"if(contains({parsed}, '{_NUMBER_MARKER}'), {restored}, {parsed})"


def json_type(variant: Sql) -> Sql:
    """Return ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``; SQL null for a missing value."""
    return f"""decode(left(schema_of_variant({variant}), 3),
        'STR', if(startswith(cast({variant} AS string), '{_NUMBER_MARKER}'), 'number', 'string'),
        'VOI', 'null', 'BOO', 'boolean', 'OBJ', 'object', 'ARR', 'array', NULL, NULL, 'number')"""


def json_string(variant: Sql) -> Sql:
    """Return the value if it is a JSON string, otherwise null."""
    return f"if({json_type(variant)} = 'string', cast({variant} AS string), NULL)"


def cast_integer(text: Sql, data_type: str = "bigint") -> Sql:
    """Cast a number or numeric string to an integer, truncating any fraction. Returns null if invalid or out of range.

    Most values contain only digits and take a fast path that skips the intermediate decimal cast.
    """
    numeric_text = rf"regexp_replace({text}, r'(?s)^(?:(?:{_NUMBER_MARKER})?{_NUMERIC_TEXT}|.*)\z', '$1$2')"
    cast_via_decimal = (
        f"try_cast(try_cast({numeric_text} AS decimal(38, 19)) AS {data_type})"
    )
    return rf"if({text} RLIKE r'^\d{{1,18}}\z', try_cast({text} AS {data_type}), {cast_via_decimal})"


def cast_double(text: Sql) -> Sql:
    """Cast a number or numeric string to a double. Returns null if invalid or non-finite."""
    number = f"try_cast(replace({text}, '{_NUMBER_MARKER}') AS double)"
    return rf"if({text} RLIKE r'^(?:{_NUMBER_MARKER})?{_NUMERIC_TEXT}\z' AND abs({number}) < double('inf'), {number}, NULL)"


def normalize_boolean(text: Sql) -> Sql:
    return (
        f"CASE WHEN lower({text}) IN ('false', '0', '0.0', '{_NUMBER_MARKER}0.0') THEN false"
        f" WHEN lower({text}) IN ('true', '1', '1.0', '{_NUMBER_MARKER}1.0') THEN true END"
    )


def valid_epoch(seconds: Sql) -> Sql:
    return (
        f"if({seconds} >= -{MAX_EPOCH} AND {seconds} <= {MAX_EPOCH}, {seconds}, NULL)"
    )


def epoch_to_local_time(seconds: Sql, time_zone: Sql = UTC) -> Sql:
    """Convert epoch seconds to a TIMESTAMP_NTZ in ``time_zone``, ignoring the session zone; null if out of range."""
    utc_timestamp = f"timestampadd(SECOND, {valid_epoch(seconds)}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return (
        utc_timestamp
        if time_zone == UTC
        else f"convert_timezone('UTC', {time_zone}, {utc_timestamp})"
    )


def is_time_zone(name: Sql) -> Sql:
    """Check whether Spark recognises the time zone. Converting with an invalid one would fail the whole job."""
    return f"{name} RLIKE '^[!-~]+$' AND try_cast(concat('2000-01-01 00:00:00 ', {name}) AS timestamp) IS NOT NULL"
