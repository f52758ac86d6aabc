"""Helpers for selecting standard document columns and filtering documents by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def texts_by_id(docs: DataFrame, *, as_stored: bool = False) -> DataFrame:
    """Select (doc_id, text) for rows with an id. Text is non-null, and valid UTF-8 unless `as_stored`."""
    text = text_or_empty() if as_stored else F.make_valid_utf8(text_or_empty())
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.select(F.col("doc_id").cast("long"), text.alias("text"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows whose `doc_id` appears in `excluded`, leaving the columns unchanged."""
    ids = excluded.select(F.col("doc_id").alias("unwanted_id"))
    return docs.join(ids, F.col("doc_id") == ids["unwanted_id"], "left_anti")
