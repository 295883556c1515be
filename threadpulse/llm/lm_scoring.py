"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target model is trained on selected documents and a background model on the whole corpus. Both are interpolated
bigram models with the same vocabulary and interpolation weights, and no counts are pruned. Scoring is leave-one-out:
a document's own counts are subtracted from both models, since they would otherwise dominate its score. The background
model has more training data, which biases all scores upward, so use them for ranking; their sign means little.

The models stay distributed. Each block of documents sends its distinct n-grams and their counts to shards, which sum
them and respond to every block with the totals. Even the most frequent n-gram therefore costs only one entry per
block, and responses can omit the n-gram keys. The vocabulary is distributed too: only the most frequent words are
broadcast, and each block looks up the remaining ids with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from threadpulse.llm import varints
from threadpulse.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffer,
    run_boundaries,
)
from threadpulse.llm.batches import (
    LARGE_SLICE_BYTES,
    Columns,
    map_batches,
    map_groups,
    map_texts,
    slice_batches,
)
from threadpulse.llm.documents import select_keyed_texts
from threadpulse.llm.words import mix64, split_words
from threadpulse.operators.relational import lookup, split_by_keys, union
from threadpulse.session import get_shuffle_partitions
from threadpulse.storage.scratch import materialize, materialize_with_metrics

# Token ids: the document boundary, any word that occurs once, common words by descending frequency, then rare words.
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2

# Approximate bytes of encoded tokens per block, and approximate number of tokens whose n-grams each shard aggregates.
BLOCK_BYTES = 1 << 20
TOKENS_PER_SHARD = 2_000_000

_ENCODED_SCHEMA = "doc_id bigint, tokens binary, rare array<bigint>, n_tokens bigint"
_BLOCK_SCHEMA = "doc_ids array<bigint>, in_target array<boolean>, tokens binary, n_tokens bigint, n_target bigint"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class InterpolationWeights:
    """Weights of the bigram and unigram frequencies. The remaining weight goes to the uniform distribution."""

    bigram: float = 0.5
    unigram: float = 0.49

    def probability(
        self,
        pair: np.ndarray,
        context: np.ndarray,
        word: np.ndarray,
        total: np.ndarray,
        n_ids: int,
    ) -> np.ndarray:
        """Return the interpolated probability from the bigram, context, word and total token counts.

        An unseen context backs off to the unigram probability.
        """
        unigram = np.where(total > 0, word / np.maximum(total, 1), 1 / n_ids)
        bigram = np.where(context > 0, pair / np.maximum(context, 1), unigram)
        return (
            self.bigram * bigram
            + self.unigram * unigram
            + (1 - self.bigram - self.unigram) / n_ids
        )


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    return {
        "word": words.distinct.view(np.int64),
        "count": np.bincount(words.codes, minlength=len(words.distinct)),
    }


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return the hash of every ``word`` that occurs at least twice, its count ``n`` and its log-scale ``level``."""
    counts = map_texts(
        texts.select("text"),
        _count_words,
        "word bigint, count bigint",
        LARGE_SLICE_BYTES,
    )
    repeated = counts.groupBy("word").agg(F.sum("count").alias("n")).where("n > 1")
    return materialize(repeated.withColumn("level", expr("int(4 * log2(n))")))


def _assign_sequential_ids(words: DataFrame, first: int) -> DataFrame:
    """Assign each ``word`` a consecutive ``id`` starting at ``first``. Only per-partition statistics are collected."""
    indexed = words.select(
        "word",
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("serial"),
    )
    indexed = materialize(indexed)
    partition_stats = (
        indexed.groupBy("part").agg(F.min("serial"), F.count("*")).collect()
    )
    id_offsets = np.zeros(
        max((row.part for row in partition_stats), default=0) + 1, np.int64
    )
    for partition_id, min_serial, count in partition_stats:
        id_offsets[partition_id], first = first - min_serial, first + count
    return indexed.select(
        "word", (col("serial") + lit(id_offsets)[col("part")]).alias("id")
    )


def _assign_token_ids(
    vocabulary: DataFrame, max_common: int
) -> tuple[tuple[np.ndarray, np.ndarray], DataFrame, int]:
    """Assign a token id to every word in the vocabulary.

    Returns the sorted hashes and matching ids of up to ``max_common`` frequent words, a DataFrame of the remaining
    words, and the total number of ids.
    """
    max_rare_level, n_words = -1, 0
    for level, count in sorted(
        vocabulary.groupBy("level").count().collect(), reverse=True
    ):
        n_words += count
        if n_words > max_common:
            max_rare_level = max(max_rare_level, level)
    is_common = col("level") > max_rare_level
    common = vocabulary.where(is_common).select("word", "n").toArrow()
    ranked = common.sort_by([("n", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()
    order = np.argsort(ranked)
    rare = _assign_sequential_ids(
        vocabulary.where(~is_common), FIRST_WORD + len(ranked)
    )
    return (ranked[order], order + FIRST_WORD), rare, FIRST_WORD + n_words


def _lookup_token_ids(
    words: np.ndarray, hashes: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Look up ``words`` in the sorted ``hashes`` and return their ids, or ``UNKNOWN`` where there is no match."""
    indices = np.searchsorted(hashes, words)
    return np.where(
        np.append(hashes, 0)[indices] == words,
        np.append(ids, UNKNOWN)[indices],
        UNKNOWN,
    )


def _encode(common: Broadcast, batch: pa.RecordBatch) -> Columns:
    """Encode each document as token ids ending in ``BOUNDARY``. ``rare`` holds the word hash of each ``UNKNOWN``."""
    words = split_words(batch["text"])
    distinct = words.distinct.view(np.int64)
    ids = _lookup_token_ids(distinct, *common.value)[words.codes]
    rare_positions = np.flatnonzero(ids == UNKNOWN)
    offsets = words.offsets + np.arange(len(batch) + 1)
    return {
        "doc_id": batch["doc_id"],
        "tokens": varints.pack(np.insert(ids, words.offsets[1:], BOUNDARY), offsets),
        "rare": to_list_array(
            distinct[words.codes[rare_positions]],
            np.searchsorted(rare_positions, words.offsets),
        ),
        "n_tokens": np.diff(offsets),
    }


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in slice_batches(batches, "tokens", BLOCK_BYTES):
        tokens, offsets = to_byte_buffer(block["tokens"])
        lengths = block["n_tokens"].to_numpy()
        rare = block["rare"].flatten().to_numpy()
        yield {
            "doc_ids": to_list_array(block["doc_id"], [0, len(block)]),
            "in_target": to_list_array(block["in_target"], [0, len(block)]),
            "tokens": to_binary_array(tokens, offsets[[0, -1]]),
            "rare": to_list_array(rare, [0, len(rare)]),
            "n_tokens": [lengths.sum()],
            "n_target": [lengths @ np.array(block["in_target"])],
        }


def _build_blocks(texts: DataFrame, target: DataFrame, common: Broadcast) -> DataFrame:
    """Pack encoded documents into numbered blocks, one per row. Texts are encoded before the join with ``target``."""
    target_ids = materialize(
        target.selectExpr(
            "CAST(doc_id AS bigint) AS doc_id", "true AS in_target"
        ).distinct()
    )
    candidates, unmatched = (
        map_texts(part, partial(_encode, common), _ENCODED_SCHEMA)
        for part in split_by_keys(texts, target_ids, "doc_id")
    )
    encoded = union([lookup(candidates, target_ids, "doc_id"), unmatched]).fillna(
        {"in_target": False}
    )
    blocks = map_batches(encoded, _pack_blocks, f"{_BLOCK_SCHEMA}, rare array<bigint>")
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _fill_unknown_tokens(row: pa.Table, found: pa.Table) -> Iterator[Columns]:
    (row,), found = row.combine_chunks().to_batches(), found.sort_by("word")
    tokens, offsets = varints.unpack(row["tokens"])
    rare = row["rare"].flatten().to_numpy()
    tokens[tokens == UNKNOWN] = _lookup_token_ids(
        rare, found["word"].to_numpy(), found["id"].to_numpy()
    )
    yield {
        **dict(zip(row.schema.names, row.columns)),
        "tokens": varints.pack(tokens, offsets),
    }


def _resolve_rare_words(blocks: DataFrame, rare: DataFrame) -> DataFrame:
    """Fill in the ids of words that were not broadcast, looking up each distinct word once per block."""
    block_words = blocks.select("block", explode(array_distinct("rare")).alias("word"))
    matched = lookup(block_words, rare, "word", "inner")
    groups = (
        blocks.toDF(*blocks.columns).groupBy("block").cogroup(matched.groupBy("block"))
    )
    return map_groups(
        blocks.sparkSession,
        groups,
        _fill_unknown_tokens,
        f"{_BLOCK_SCHEMA}, block bigint",
    )


class _Block:
    """A block's distinct unigram and bigram keys, and the mapping from token positions to those keys."""

    def __init__(self, row: pa.RecordBatch, shards: int):
        tokens, _ = varints.unpack(row["tokens"])
        self.offsets = np.append(0, np.flatnonzero(tokens == BOUNDARY) + 1)
        self.document = offsets_to_parent_indices(self.offsets)
        self.in_target = np.array(row["in_target"].flatten())[self.document]
        # The context of a document's first token is BOUNDARY, so point it at the document's own last token.
        self.previous = np.arange(len(tokens)) - 1
        self.previous[self.offsets[:-1]] = self.offsets[1:] - 1
        # Cantor pairing keeps the keys of frequent words small. Unigram keys are even and bigram keys are odd.
        # It is collision-free for up to 1.5 billion words; beyond that it wraps around and acts as a hash.
        id_sum = tokens[self.previous] + tokens
        unigrams, self.unigram = np.unique(2 * tokens, return_inverse=True)
        bigrams, bigram = np.unique(
            (id_sum * (id_sum + 1) + 2 * tokens + 1) & (2**63 - 1), return_inverse=True
        )
        self.keys = np.append(unigrams, bigrams)
        self.bigram = bigram + len(unigrams)
        self.shard = (mix64(self.keys.view(np.uint64)) % np.uint64(shards)).astype(
            np.min_scalar_type(shards)
        )
        key_order = np.argsort(self.keys, kind="stable")
        self.sent = key_order[np.argsort(self.shard[key_order], kind="stable")]

    def counts(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return the count of each key, in request order (by shard, then key)."""
        counts = sum(
            np.bincount(keys, weights, len(self.keys))
            for keys in (self.unigram, self.bigram)
        )
        return counts.astype(np.int64)[self.sent]

    def own(self, keys: np.ndarray) -> np.ndarray:
        """Return the within-document count of the key at each token position."""
        _, inverse, counts = np.unique(
            self.document * len(self.keys) + keys,
            return_inverse=True,
            return_counts=True,
        )
        return counts[inverse]


def _build_count_requests(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit one row per block and shard, with the sorted, delta-encoded keys and their counts for both models."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block = _Block(row, shards)
        keys = block.keys[block.sent]
        shard = block.shard[block.sent]
        bounds = run_boundaries(shard)
        deltas = np.diff(keys, prepend=0)
        deltas[bounds[:-1]] = keys[bounds[:-1]]
        yield {
            "block": pa.repeat(row["block"][0], len(bounds) - 1),
            "shard": shard[bounds[:-1]],
            "gaps": varints.pack(deltas, bounds),
            "target": varints.pack(block.counts(block.in_target), bounds),
            "background": varints.pack(block.counts(), bounds),
        }


def _decode_request_keys(requests: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    deltas, bounds = varints.unpack(requests["gaps"])
    prefix_sums = sizes_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


def _sum_counts_by_key(requests: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Return a three-row array of the sorted distinct keys, their target counts and their background counts."""

    def merge_counts(parts: list[np.ndarray]) -> np.ndarray:
        entries = np.hstack(parts)
        entries = entries.take(np.argsort(entries[0]), axis=1)
        run_starts = run_boundaries(entries[0])[:-1]
        return np.vstack(
            [entries[0, run_starts], np.add.reduceat(entries[1:], run_starts, axis=1)]
        )

    parts, n_pending = [], 0
    for rows in requests:
        if n_pending > TOKENS_PER_SHARD:
            parts, n_pending = [merge_counts(parts)], 0
        counts = (varints.unpack(rows[model])[0] for model in ("target", "background"))
        parts.append(np.stack([_decode_request_keys(rows)[0], *counts]))
        n_pending += parts[-1].shape[1]
    return merge_counts(parts)


def _build_count_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Respond to each request with the total counts of its keys.

    A shard's requests are streamed twice, first to aggregate and then to respond, so only the totals stay in memory.
    """
    runs = (
        (
            (batch["shard"][start].as_py(), batch["answering"][start].as_py()),
            batch.slice(start, stop - start),
        )
        for batch in batches
        for start, stop in pairwise(
            run_boundaries(np.array(batch["shard"]), np.array(batch["answering"]))
        )
    )
    for (_, is_response_pass), group in groupby(runs, itemgetter(0)):
        if not is_response_pass:
            totals = _sum_counts_by_key(rows for _, rows in group)
            continue
        for _, rows in group:
            keys, bounds = _decode_request_keys(rows)
            _, target, background = totals.take(
                np.searchsorted(totals[0], keys), axis=1
            )
            responses = {
                "target": varints.pack(target, bounds),
                "background": varints.pack(background, bounds),
            }
            yield {"block": rows["block"], "shard": rows["shard"], **responses}


@dataclass(frozen=True)
class _Scorer:
    interpolation: InterpolationWeights
    shards: int
    n_ids: int
    n_target: int
    n_tokens: int

    def score(self, row: pa.Table, responses: pa.Table) -> Iterator[Columns]:
        (row,), responses = row.combine_chunks().to_batches(), responses.sort_by(
            "shard"
        )
        block = _Block(row, self.shards)
        lengths = np.diff(block.offsets)
        own_word = block.own(block.unigram)
        own_pair = block.own(block.bigram)

        def compute_loss(
            model: str, total: int, in_model: np.ndarray | bool
        ) -> np.ndarray:
            counts = np.empty(len(block.keys), np.int64)
            counts[block.sent] = varints.unpack(responses[model].combine_chunks())[0]
            word = counts[block.unigram] - in_model * own_word
            pair = counts[block.bigram] - in_model * own_pair
            n_other_tokens = total - in_model * lengths[block.document]
            p = self.interpolation.probability(
                pair, word[block.previous], word, n_other_tokens, self.n_ids
            )
            return np.bincount(block.document, -np.log2(p)) / lengths

        yield {
            "doc_id": row["doc_ids"].flatten(),
            "n_tokens": lengths,
            "target_loss": compute_loss("target", self.n_target, block.in_target),
            "background_loss": compute_loss("background", self.n_tokens, True),
        }


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    max_common: int = 500_000,
    interpolation: InterpolationWeights = InterpolationWeights(),
) -> DataFrame:
    """Score each document by the difference between its target and background cross-entropy.

    Returns one row per input row with ``doc_id``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits per
    token, and their difference ``score``. A lower score means a document is more similar to those whose ``doc_id`` is
    in ``target``.

    Texts are lowercased, split on whitespace and terminated with a boundary token, which is the only token of a null
    or empty text. The vocabulary holds every word that occurs at least twice, regardless of corpus size. A word that
    occurs once is unseen by both models when its document is scored, so all such words are counted and scored as a
    single unknown token. Up to ``max_common`` words are broadcast and the rest joined; this does not affect the result.

    Every row is counted, including those with null or duplicate ids, but a null id is never in the target. A model
    with no training text is uniform. Texts are never truncated, other columns are ignored, and empty input returns no
    rows.
    """
    spark = documents.sparkSession
    texts = select_keyed_texts(documents).select("doc_id", "text")
    common, rare, n_ids = _assign_token_ids(_build_vocabulary(texts), max_common)
    blocks, token_counts = materialize_with_metrics(
        _resolve_rare_words(
            _build_blocks(texts, target, spark.sparkContext.broadcast(common)), rare
        ),
        **{
            column: expr(f"coalesce(sum({column}), 0)")
            for column in ("n_target", "n_tokens")
        },
    )
    partitions = get_shuffle_partitions(spark)
    shards = partitions * max(
        1, math.ceil(token_counts["n_tokens"] / TOKENS_PER_SHARD / partitions)
    )
    schema = "block bigint, shard int, target binary, background binary"
    requests = (
        map_batches(
            blocks.select("block", "in_target", "tokens"),
            partial(_build_count_requests, shards),
            f"{schema}, gaps binary",
        )
        .repartitionById(partitions, col("shard") % partitions)
        .withColumn("answering", explode(lit([False, True])))
        .sortWithinPartitions("shard", "answering")
    )
    scorer = _Scorer(interpolation, shards, n_ids, **token_counts)
    # Re-alias the columns to avoid an ambiguous self-join, since the responses are derived from the blocks.
    grouped_blocks = blocks.toDF(*blocks.columns).groupBy("block")
    cogrouped = grouped_blocks.cogroup(
        map_batches(requests, _build_count_responses, schema).groupBy("block")
    )
    losses = map_groups(spark, cogrouped, scorer.score, _SCORE_SCHEMA)
    return losses.withColumn("score", col("target_loss") - col("background_loss"))
