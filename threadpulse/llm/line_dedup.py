"""Deduplicate lines that occur in many documents, using only built-in Spark expressions.

Only line hashes and positions are shuffled. The result is a keep bitmap per document: a map from word index to a
64-bit word, where bit ``i % 64`` of word ``i // 64`` is set if line ``i`` is kept. Words with no dropped lines are
omitted, so an unchanged document has an empty bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    col,
    count_distinct,
    dense_rank,
    desc,
    expr,
    first,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from threadpulse.llm.documents import (
    DOCUMENT_KEY,
    join_on_key,
    select_keyed_texts,
    join_document_attributes,
)
from threadpulse.llm.expressions import ascii_lower
from threadpulse.operators.relational import with_column_evaluated_once
from threadpulse.session import get_shuffle_partitions
from threadpulse.storage.scratch import materialize

# The characters that are stripped from both ends of a line.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"

_HASH_COLUMNS = ("high", "low")


def _hash_lines(min_length: int) -> Column:
    """Return a 128-bit hash of each normalized line of ``text``, or null for lines too short to deduplicate."""

    def hash_line(line: Column) -> Column:
        halves = xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
        return when(length(line) >= min_length, struct(*halves))

    normalized = transform(
        split("text", "\n"),
        lambda line: ascii_lower(btrim(line, lit(WHITESPACE_CHARS))),
    )
    return transform(normalized, hash_line)


def _range_partition_lines(hashed: DataFrame) -> DataFrame:
    """Sort line occurrences by hash, document and position into numbered range partitions of roughly equal size.

    Boundaries can fall within a hash, so a very frequent line is spread over several tasks. Spark picks the boundaries
    by sampling, so the result is materialized to keep them stable.
    """
    lines = hashed.select(
        *DOCUMENT_KEY, "serial", posexplode("hashes").alias("position", "hash")
    )
    order = [*_HASH_COLUMNS, desc("doc_id"), "position", "serial"]
    return materialize(
        lines.where("hash IS NOT NULL")
        .select("hash.*", *DOCUMENT_KEY, "position", "serial")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            spark_partition_id().alias("range"),
            *_HASH_COLUMNS,
            *DOCUMENT_KEY,
            "position",
        )
    )


def _dropped(ranges: DataFrame, min_documents: int) -> DataFrame:
    """For lines in at least ``min_documents`` documents, return the occurrences outside the one with the largest id.

    Each range is streamed by its own task. This resolves every line except the first and last, which may continue in
    other ranges. The aggregates for those boundary lines, at most two per range, are broadcast.
    """
    line_window = Window.partitionBy("range", *_HASH_COLUMNS).orderBy(desc("doc_id"))
    unbounded_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_hashes = [
        agg_fn("high").over(Window.partitionBy("range")) for agg_fn in (F.min, F.max)
    ]
    candidates = materialize(
        ranges.repartitionById(get_shuffle_partitions(ranges.sparkSession), "range")
        .withColumns(
            {
                "keeper": first("doc_id").over(line_window),
                "document_no": dense_rank().over(line_window),
            }
        )
        .withColumn("n_documents", F.max("document_no").over(unbounded_window))
        .withColumn("at_edge", col("high").isin(boundary_hashes))
        .where(f"at_edge OR n_documents >= {min_documents}")
    )
    boundary_stats = (
        candidates.where("at_edge")
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.max("keeper").alias("overall_keeper"),
            count_distinct(struct("doc_id")).alias("overall_documents"),
        )
    )
    return (
        candidates.join(broadcast(boundary_stats), list(_HASH_COLUMNS), "left")
        .where(greatest("n_documents", "overall_documents") >= min_documents)
        .where(~greatest("keeper", "overall_keeper").eqNullSafe(col("doc_id")))
    )


def compute_keep_bitmaps(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return the document key, ``n_lines``, ``n_dropped`` and the ``keep`` bitmap for every input row.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least ``min_length`` code points
    that occurs in at least ``min_documents`` documents is kept only in the document with the largest id, which retains
    all of its occurrences. A null or empty text is one empty line. Rows that share an id count as one document, as do
    all rows with a null id, which sorts below every other id. Texts are never truncated, columns other than
    ``doc_id`` and ``text`` are ignored, and empty input returns no rows.
    """
    hashed = materialize(
        select_keyed_texts(documents)
        .select(
            *DOCUMENT_KEY,
            _hash_lines(min_length).alias("hashes"),
            monotonically_increasing_id().alias("serial"),
        )
        .withColumn("n_lines", size("hashes").cast("bigint"))
    )
    bitmaps = (
        _dropped(_range_partition_lines(hashed), min_documents)
        .groupBy(*DOCUMENT_KEY, expr("shiftright(position, 6) AS word"))
        .agg(expr("bit_or(shiftleft(1L, position & 63)) AS bits"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            expr("sum(bit_count(bits)) AS n_dropped"),
            expr(
                "map_from_entries(sort_array(collect_list(struct(word, ~bits)))) AS keep"
            ),
        )
    )
    return join_on_key(hashed.drop("hashes", "serial"), bitmaps).withColumns(
        {
            "n_dropped": expr("coalesce(n_dropped, 0)"),
            "keep": expr("coalesce(keep, map())"),
        }
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct, with ``n_dropped`` and ``kept_text`` (null if the text is null)."""
    rows = join_document_attributes(
        documents, bitmaps.where("n_dropped > 0").dropDuplicates(list(DOCUMENT_KEY))
    )
    words = expr(
        "transform(sequence(0, int(n_lines DIV 64)), word -> coalesce(try_element_at(keep, word), -1L))"
    )
    kept_lines_sql = "filter(split(row.text, '\\n'), (line, i) -> getbit(words[shiftright(i, 6)], i & 63) = 1)"
    return with_column_evaluated_once(rows, "words", words).selectExpr(
        "row",
        "coalesce(n_dropped, 0) AS n_dropped",
        f"IF(keep IS NULL, row.text, array_join({kept_lines_sql}, '\\n')) AS kept_text",
    )


def remove_repeated_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove the lines dropped by :func:`compute_keep_bitmaps`, preserving all rows and columns of ``documents``.

    A document that loses every line is kept with an empty text. ``n_chars``, if present, is updated for changed texts.
    """
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in documents.columns:
        n_chars = length("kept_text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("n_dropped") > 0, n_chars).otherwise(col("row.n_chars"))
        )
    deduplicated = apply_bitmaps(
        documents, compute_keep_bitmaps(documents, min_length, min_documents)
    )
    return deduplicated.select(row.alias("row")).select("row.*")
