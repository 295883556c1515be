"""Document keys and helpers for joining per-document results back to the input rows.

Operators work on a narrow key instead of the text. Ids can be null or duplicated, so the key combines the id with a
hash of the text: rows that match on both get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from threadpulse.operators.relational import (
    lookup,
    split_by_keys,
    repartition_for_fanout,
    union,
    anti_join_keys,
)
from threadpulse.storage.scratch import materialize

DOCUMENT_KEY = ("doc_id", "text_hash")

# The copies of a row are generated in pages of this size.
COPIES_PER_PAGE = 100_000


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def key_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the document key, a non-null ``text`` and any ``extra_columns``."""
    return documents.select(
        *key_columns(), text_or_empty().alias("text"), *extra_columns
    )


def _with_join_key(rows: DataFrame) -> DataFrame:
    """Add a null-safe join ``key``. Structs compare null fields as equal, so null ids also match."""
    return rows.withColumn("key", struct(*DOCUMENT_KEY))


def _wrap_in_struct(documents: DataFrame) -> DataFrame:
    """Nest the caller's columns in a ``row`` struct to avoid name collisions with internal columns."""
    return documents.select(
        struct("*").alias("row"), struct(*key_columns()).alias("key")
    )


def join_on_key(rows: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join two narrow tables on the document key."""
    return lookup(
        _with_join_key(rows), _with_join_key(attributes).drop(*DOCUMENT_KEY), "key"
    ).drop("key")


def explode_copies(rows: DataFrame) -> DataFrame:
    """Expand each row grouped by key into ``copies`` rows, numbered by ``copy`` from 1 and spread across tasks."""
    pages = repartition_for_fanout(
        rows.withColumn(
            "page", expr(f"explode(sequence(1L, copies, {COPIES_PER_PAGE}))")
        ),
        *DOCUMENT_KEY,
        "page",
    )
    return pages.withColumn(
        "copy",
        expr(f"explode(sequence(page, least(copies, page + {COPIES_PER_PAGE - 1})))"),
    )


def join_document_attributes(documents: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join the documents to ``attributes``, nesting the original columns in a ``row`` struct.

    Only documents that may have a match are shuffled.
    """
    attributes = materialize(_with_join_key(attributes).drop(*DOCUMENT_KEY))
    candidates, unmatched = split_by_keys(_wrap_in_struct(documents), attributes, "key")
    return union([lookup(candidates, attributes, "key"), unmatched])


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``exclusions``, preserving all columns."""
    keys = materialize(_with_join_key(exclusions).select("key").distinct())
    return anti_join_keys(_wrap_in_struct(documents), keys, "key").select("row.*")
