"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns. Each stage's output is written to shared
scratch storage before the next stage reads it, so losing an executor recomputes at most part of one stage.

All stages process texts of any length without truncation, accept extra columns with any names, and return empty
output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.llm.decontamination import remove_contaminated
from threadpulse.llm.line_dedup import remove_repeated_lines
from threadpulse.llm.near_duplicates import remove_near_duplicates
from threadpulse.llm.quality import remove_low_quality
from threadpulse.llm.queries import pack_documents, read_documents, read_table
from threadpulse.storage.scratch import new_scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null, empty and blank texts.

    The score threshold is inclusive. Rows with null or duplicate IDs are scored independently on their own text.
    """
    return remove_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each text. All rows are preserved, even if their text becomes empty.

    Null texts remain null. Rows with the same ID, including null, count as one document; a null ID sorts lowest.
    """
    return remove_repeated_lines(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, near-duplicates and duplicate rows, keeping one row with the lowest ID per group.

    Null, empty and blank texts form a single group. A null ID is kept only if its group has no non-null ID.
    """
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts never match.

    Rows with null or duplicate IDs are checked independently, and uncontaminated duplicate rows are preserved.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into training sequences. A null or empty text yields only the end-of-text token.

    Each occurrence of a duplicate row is packed, and rows with null IDs are packed like any other row.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, deleting each stage's scratch tables when it ends."""
    docs = read_documents(spark, sf_dir)
    output_dir = new_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            (output_dir / name).write_table(stage(spark, docs, sf_dir))
        docs = (output_dir / name).read_table()
    return docs
