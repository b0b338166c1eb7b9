"""Document keys and column helpers for joining operator results back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies a document even when ids are null or duplicated, and sorts by id with nulls last.
# Rows with the same id and text are treated as one document.
DOCUMENT_KEY = ("place", "text_hash")

# Word delimiters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

_MAX_SORT_POSITION = 2**63 - 1


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def document_key() -> tuple[Column, Column]:
    """Return the ``DOCUMENT_KEY`` columns, derived from ``doc_id`` and ``text``."""
    return F.coalesce(doc_id(), F.lit(_MAX_SORT_POSITION)).alias("place"), F.xxhash64(
        text()
    ).alias("text_hash")


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns followed by ``columns``."""
    return docs.select(*document_key(), *columns)


def row_struct() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")
