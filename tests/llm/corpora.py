"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """
    doc version spans content offset piece label size words item items shingles labels text_id
    class_id unwanted_id verdict score payload identity digest part rank sequence_id""".split()

# Null, empty, whitespace-only, punctuation-only, very short and non-ASCII texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!... ---",
    "a",
    "\x00",
    "Ünïcödé İK",
    "漢字かな交じり文。",
    "🙂" * 40,
]


def create_df_with_conflicts(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable
) -> DataFrame:
    """Create a DataFrame from the rows, adding any CONFLICTING_COLUMNS not in the schema."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(schema))
    for name in sorted(set(CONFLICTING_COLUMNS) - set(schema)):
        table = table.append_column(name, pa.array([name] * len(records), pa.string()))
    return spark.createDataFrame(table)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows."""
    return create_df_with_conflicts(
        spark, {"doc_id": pa.int64(), "text": pa.string()}, rows
    )


def words(
    seed: int, count: int, syllables: Sequence[str] = "ka lo mi ne pu ré sa tü".split()
):
    """Generate synthetic words deterministically from the seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    """Generate a text of `count` space-separated synthetic words."""
    return " ".join(words(seed, count))


def generate_chinese_text(seed: int, count: int) -> str:
    """Generate `count` random Chinese characters without spaces."""
    return "".join(
        map(chr, random.Random(seed).choices(range(ord("一"), ord("龥")), k=count))
    )


def shingles(text: str | None, width: int = 5) -> frozenset:
    """Return the text's word shingles (pure-Python reference implementation)."""
    spaced_text = re.sub("[ぁ-ヿ一-鿿]", r" \g<0> ", text or "")
    tokens = re.findall(r"[^\W_]+", spaced_text.lower())
    starts = range(max(len(tokens) - width + 1, 1))
    return frozenset(tuple(tokens[i : i + width]) or text or "" for i in starts)
