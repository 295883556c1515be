"""Count tokens without materializing token ids by tokenizing each distinct pre-token in the corpus once."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    monotonically_increasing_id,
    octet_length,
)

from threadpulse.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from threadpulse.llm.batches import (
    LARGE_SLICE_BYTES,
    Columns,
    passthrough_columns,
    map_texts,
)
from threadpulse.llm.documents import select_keyed_texts
from threadpulse.llm.tokenizing import broadcast_tokenizer, load_tokenizer
from threadpulse.operators.relational import lookup
from threadpulse.storage.scratch import materialize

# Longer pre-tokens are never broadcast, which bounds the broadcast in bytes as well as in rows.
COMMON_BYTES = 64

_SUBTOTAL_SCHEMA = "doc_id bigint, n_bytes bigint, subtotal bigint, rare array<struct<pre_token: string, frequency: bigint>>"


def _corpus_frequencies(definition: Broadcast[str], batch: pa.RecordBatch) -> Columns:
    vocabulary, codes, _ = load_tokenizer(definition.value).pre_tokens(batch["text"])
    return {
        "text": vocabulary,
        "frequency": np.bincount(codes, minlength=len(vocabulary)),
    }


def _piece_counts(definition: Broadcast[str], batch: pa.RecordBatch) -> Columns:
    piece_counts = map(
        load_tokenizer(definition.value).count_pieces, batch["text"].to_pylist()
    )
    return {
        "pre_token": batch["text"],
        "level": batch["level"],
        "pieces": list(piece_counts),
    }


def _document_subtotals(
    definition: Broadcast[str], common: Broadcast[pa.Table], batch: pa.RecordBatch
) -> Columns:
    """For each document, sum the piece counts of ``common`` pre-tokens and list the frequencies of the rest."""
    vocabulary, codes, offsets = load_tokenizer(definition.value).pre_tokens(
        batch["text"]
    )
    pair_keys, frequency = np.unique(
        offsets_to_parent_indices(offsets) * len(vocabulary) + codes, return_counts=True
    )
    doc_indices, vocab_indices = np.divmod(pair_keys, len(vocabulary))
    doc_offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))

    common_indices = pc.index_in(common.value["pre_token"], vocabulary)
    piece_counts = np.full(len(vocabulary), -1)
    piece_counts[common_indices.drop_null().to_numpy()] = (
        common.value["pieces"].filter(common_indices.is_valid()).to_numpy()
    )
    is_rare = piece_counts[vocab_indices] < 0
    rare = pa.StructArray.from_arrays(
        [vocabulary.take(vocab_indices[is_rare]), frequency[is_rare]],
        ["pre_token", "frequency"],
    )
    return {
        **passthrough_columns(batch),
        "subtotal": np.diff(
            sizes_to_offsets(
                np.where(is_rare, 0, frequency * piece_counts[vocab_indices])
            )[doc_offsets]
        ),
        "rare": to_list_array(rare, sizes_to_offsets(is_rare)[doc_offsets]),
    }


def _pre_token_table(texts: DataFrame, definition: Broadcast[str]) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``pieces`` count and ``level``, ``int(4 * log2(frequency))``."""
    count_frequencies = partial(_corpus_frequencies, definition)
    frequencies = map_texts(
        texts.select("text"),
        count_frequencies,
        "text string, frequency bigint",
        LARGE_SLICE_BYTES,
    )
    vocabulary = frequencies.groupBy("text").agg(
        expr("int(4 * log2(sum(frequency))) AS level")
    )
    schema = "pre_token string, level int, pieces bigint"
    return materialize(
        map_texts(vocabulary, partial(_piece_counts, definition), schema)
    )


def _highest_rare_level(pre_tokens: DataFrame, max_common: int) -> int:
    """Return the lowest level with at most ``max_common`` pre-tokens above it."""
    for level, count in sorted(
        pre_tokens.groupBy("level").count().collect(), reverse=True
    ):
        max_common -= count
        if max_common < 0:
            return level
    return -1


def count_tokens(
    documents: DataFrame, tokenizer_file: str, max_common: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every input row, matching the ``tokenizers`` library.

    Piece counts are joined to each document's pre-token frequencies in two steps. The most frequent pre-tokens would
    be hot keys, so up to ``max_common`` of them are broadcast and summed map-side. The rest use a shuffle join.
    The value of ``max_common`` does not affect the result.

    Null and empty texts have zero bytes and zero tokens. Rows with null or duplicate ids are counted independently.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    texts = select_keyed_texts(documents).selectExpr(
        "doc_id", "text", "bigint(octet_length(text)) AS n_bytes"
    )
    pre_tokens = _pre_token_table(texts, definition)
    max_rare_level = _highest_rare_level(pre_tokens, max_common)
    is_common = (col("level") > max_rare_level) & (
        octet_length("pre_token") <= COMMON_BYTES
    )
    common = (
        pre_tokens.where(is_common)
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )

    compute_subtotals = partial(
        _document_subtotals,
        definition,
        documents.sparkSession.sparkContext.broadcast(common),
    )
    subtotals = map_texts(texts, compute_subtotals, _SUBTOTAL_SCHEMA, LARGE_SLICE_BYTES)
    subtotals = materialize(
        subtotals.withColumn("serial", monotonically_increasing_id())
    )
    rare_subtotals = (
        lookup(
            subtotals.select("serial", inline("rare")),
            pre_tokens.where(~is_common),
            "pre_token",
            "inner",
        )
        .groupBy("serial")
        .agg(expr("sum(frequency * pieces) AS rest"))
    )
    totals = subtotals.join(rare_subtotals, "serial", "left")
    return totals.selectExpr(
        "doc_id", "n_bytes", "subtotal + coalesce(rest, 0) AS n_tokens"
    )
