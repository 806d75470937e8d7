"""Small test corpora. All texts are synthetic, including the unusual and malformed-looking ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
COMMON_WORDS = ["the", "of", "a"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "two words",
    "ÉCOLE école İ ß  glued together\x1c\x85",
    "nul\x00byte \x00 \x00\x00",
    "日本語のテキスト 😀 👩‍👩‍👧",
    "it's  they'LL   'd don't\n\n  x  \n",
    "12345 6.78e9 ½ ٣",
    "x" * 31 + " " + "x" * 32 + " " + "x" * 33 + " " + "y" * 700,
]


def create_padded_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame, padding rows shorter than the schema with trailing nulls."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ``doc_id`` values starting at 0."""
    return create_padded_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(names, lit("in the way")))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "tu", "sha"),
) -> str:
    """Generate random sentences of synthetic words mixed with a few stop words."""
    words = [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)
