"""Corpus queries with production settings. Each reads its input tables from ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from threadpulse.llm import line_dedup, neighbours, packing
from threadpulse.llm.clustering import cluster_embeddings
from threadpulse.llm.decontamination import flag_contamination
from threadpulse.llm.embedding_dedup import group_duplicate_embeddings
from threadpulse.llm.importance import importance_resample
from threadpulse.llm.lm_scoring import cross_entropy_difference
from threadpulse.llm.near_duplicates import near_duplicate_classes
from threadpulse.llm.page_labels import label_by_pages
from threadpulse.llm.quality import classify_quality
from threadpulse.llm.secret_scan import PATTERNS, find_secrets
from threadpulse.llm.token_counts import count_tokens
from threadpulse.llm.tokenizing import tokenizer_path
from threadpulse.llm.url_filter import UrlModel, filter_urls
from threadpulse.storage.location import Location

SEQUENCE_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"

# A file of up to SMALL_FILE_BYTES may be a single row group. Each BYTES_PER_TASK of it justifies a separate task.
SMALL_FILE_BYTES = 128 << 20
BYTES_PER_TASK = 1 << 20

# Allow/block rules for the crawl, keyed by host and path prefix.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning a single small file that would otherwise run on one core."""
    documents = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    table_path = Location(spark, folder) / "documents.parquet"
    if table_path.is_folder() or table_path.size() > SMALL_FILE_BYTES:
        return documents
    n_partitions = min(parallelism, table_path.size() // BYTES_PER_TASK)
    return documents.repartition(n_partitions) if n_partitions > 1 else documents


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by rule, falling back to boosted trees trained on weak labels from all pages."""
    pages = read_table(spark, folder, "pages")
    return filter_urls(pages, URL_RULES, UrlModel.fit(label_by_pages(pages)))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents longer than one training sequence."""
    counts = count_tokens(
        read_documents(spark, folder), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document against those labelled high-quality and non-toxic; lower means more similar."""
    target = read_table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return cross_entropy_difference(read_documents(spark, folder), target)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact and near-duplicate documents and flag the one to keep in each group."""
    return near_duplicate_classes(read_documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of known-pattern matches, plus all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product of each one whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(embeddings), embeddings.where("vec_id % 20 = 0"), k=20
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = packing.token_pieces(
        documents, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, with_ids=False
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences using best-two-fit bin packing."""
    return pack_documents(read_documents(spark, folder))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's line count, dropped boilerplate line count and a digest of the remaining text."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    return line_dedup.apply_bitmaps(
        documents, line_dedup.compute_keep_bitmaps(documents)
    ).selectExpr(
        "row.doc_id",
        "bigint(size(split(coalesce(row.text, ''), '\\n'))) AS n_lines",
        "n_dropped",
        "sha2(coalesce(kept_text, ''), 256) AS kept_sha256",
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report where it occurs."""
    return flag_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Decide whether to keep each document, using source and language as proxies for host and site section."""
    verdicts = classify_quality(
        read_documents(spark, folder), read_table(spark, folder, "labels")
    )
    return verdicts.drop("text_hash")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.98 and return link counts and connected components."""
    return group_duplicate_embeddings(
        read_table(spark, folder, "embeddings"), threshold=0.98, within="label"
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's similarity to the benchmark and rank the 25% selected by importance resampling."""
    return importance_resample(
        read_documents(spark, folder),
        read_table(spark, folder, "benchmark"),
        percent=25,
        seed=7,
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with per-cluster and total inertia and a centroid digest."""
    result = cluster_embeddings(
        read_table(spark, folder, "embeddings"), dimensions=64, k=40, rounds=5, seed=2
    )
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    clusters = result.clusters.select(
        "cluster", col("inertia").alias("own"), digest.alias("centroid_sha256")
    )
    return result.assignments.join(broadcast(clusters), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        col("own").alias("cluster_inertia"),
        lit(result.inertia).cast("bigint").alias("inertia"),
        "centroid_sha256",
    )
