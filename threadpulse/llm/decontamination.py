"""Finding benchmark passages in a corpus by spaced seeds, with built-in expressions only.

A mask such as ``1111011`` hashes the words under its ones and ignores those under its zeros, so a replaced word does
not spoil every hash around it. Equal hashes align a document with the benchmark, and the words around each such hit
are then compared one by one.

A seed in a prompt that many items share would align a document with all of them. Such a *crowded* seed is not joined
to its places. Instead, each window through it is hashed whole, on both sides, once for every choice of words that may
be ignored. Those longer seeds are equal exactly if the windows overlap, so they need no comparison and lose nothing.

Either way a document is matched with a *passage*, a window with some words ignored or none, whichever items hold it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from threadpulse.llm.documents import (
    DOCUMENT_KEY,
    join_on_key,
    key_columns,
    text_or_empty,
    exclude_documents,
)
from threadpulse.operators.relational import (
    with_column_evaluated_once,
    lookup,
    prefilter,
)
from threadpulse.session import run_concurrently
from threadpulse.storage.scratch import materialize, materialize_with_metrics

# Words are runs of letters, marks and digits; case and everything between words are ignored.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` aligned words of which at most ``substitutions`` differ.

    An item with fewer words than that, however few, must occur whole: with one word replaced at most if it has
    ``tolerant_words``, and otherwise unchanged. The masks are checked to hit every overlap of every length, and an item
    too short for any mask is its own seed, so seeding loses nothing. A seed is crowded if the benchmark has it in more
    than ``crowd`` different surroundings, which changes the work and never the result.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "1110100011")
    tolerant_words: int = 10
    crowd: int = 4

    def __post_init__(self):
        if (
            not self.shortest_mask <= min(self.tolerant_words, self.window)
            or self.window > 31
        ):
            raise ValueError(
                "the shortest mask must fit tolerant_words and the window, which is 31 words at most"
            )
        for n_words in range(self.shortest_mask, self.window + 1):
            for replaced in combinations(range(n_words), self.tolerance(n_words)):
                if not any(
                    all(
                        mask[place] == "0" or start + place not in replaced
                        for place in range(len(mask))
                    )
                    for mask in self.masks
                    for start in range(n_words - len(mask) + 1)
                ):
                    raise ValueError(
                        f"no mask hits an overlap of {n_words} in which the words {replaced} are replaced"
                    )

    def tolerance(self, n_words: int) -> int:
        """How many words may differ in an overlap of ``n_words``."""
        if n_words == self.window:
            return self.substitutions
        return min(self.substitutions, 1) if n_words >= self.tolerant_words else 0

    def ignorable(self, n_words: int) -> list[int]:
        """Every set of words that may differ in an overlap of ``n_words``, as bits."""
        sizes = range(self.tolerance(n_words) + 1)
        return [
            sum(1 << place for place in places)
            for size in sizes
            for places in combinations(range(n_words), size)
        ]

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """How far before a seed an overlap that contains it can start."""
        return self.window - self.shortest_mask


def _words(rows: DataFrame, identity: list[Column]) -> DataFrame:
    words = transform(
        regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0),
        lambda w: xxhash64(w),
    )
    return rows.select(*identity, explode(array(words)).alias("words"))


def _seed_hash(mask: str, whole: bool = False) -> Column:
    """The mask's hash at ``position``. It is null unless the mask fits there, or with ``whole`` covers the text."""
    picked = ", ".join(
        f"words[position + {place}]" for place, bit in enumerate(mask) if bit == "1"
    )
    fits = (
        f"position = 0 AND {len(mask)} = size(words)"
        if whole
        else f"position + {len(mask)} <= size(words)"
    )
    return expr(f"IF({fits}, xxhash64({int(mask, 2)}, {picked}), NULL)")


def _explode_seeds(texts: DataFrame, seeds: Sequence[Column]) -> DataFrame:
    """A row per word ``position`` (from 0) and ``seed`` there."""
    return (
        texts.withColumn("position", expr("explode(sequence(0, size(words)))"))
        .withColumn("seed", explode(array(*seeds)))
        .where("seed IS NOT NULL")
    )


def _context_words(rule: OverlapRule) -> Column:
    """The words that an overlap through a seed can cover, null beyond the ends of the text."""
    return array(
        *(
            get("words", col("position") + place)
            for place in range(-rule.lead, rule.window)
        )
    )


def _explode_windows(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Every window through each seed, by its ``shift`` within the context and its ``first_word`` within the text."""
    shifted = seeds.withColumn("shift", expr(f"explode(sequence(0, {rule.lead}))"))
    return shifted.withColumn("first_word", expr(f"position + shift - {rule.lead}"))


def _passage_hash_sql(
    words: str, ignored: str, rule: OverlapRule, start: str = "0"
) -> str:
    """The hash of ``n_words`` of an array from ``start`` on, without those whose bit is set in ``ignored``."""
    kept = (
        f"IF({i} < n_words AND getbit({ignored}, {i}) = 0, {words}[{start} + {i}], 0L)"
        for i in range(rule.window)
    )
    return f"xxhash64(n_words, {ignored}, {', '.join(kept)})"


def _with_passage_hashes(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Windows that come with their ``words`` instead of a ``passage`` get one for each set of ``ignored`` words."""
    choices = lit([rule.ignorable(n_words) for n_words in range(rule.window + 1)])
    ignorable = choices[expr("IF(words IS NULL, 0, n_words)")]
    passage = expr(f"coalesce(passage, {_passage_hash_sql('words', 'ignored', rule)})")
    return (
        windows.withColumn("ignored", explode(ignorable))
        .withColumn("passage", passage)
        .drop("words")
    )


class BenchmarkIndex:
    """The seeds and passages of a ``benchmark`` (``item_id``, ``text``) of any size.

    ``passages`` tells which ``item_id`` holds each ``passage``, and from which ``item_word``.
    """

    def __init__(self, benchmark: DataFrame, rule: OverlapRule = OverlapRule()):
        self.rule = rule
        short_masks = ["1" * n_words for n_words in range(1, rule.shortest_mask)]
        seeds = [
            *map(_seed_hash, rule.masks),
            *(_seed_hash(mask, whole=True) for mask in short_masks),
        ]
        n_words = least(F.size("words"), lit(rule.window)).alias("n_words")
        places, measured = materialize_with_metrics(
            _explode_seeds(_words(benchmark, [col("item_id")]), seeds).select(
                "item_id",
                "position",
                "seed",
                n_words,
                _context_words(rule).alias("wanted"),
            ),
            lengths=collect_set("n_words"),
        )
        self.masks = [
            *rule.masks,
            *(mask for mask in short_masks if len(mask) in measured["lengths"]),
        ]
        crowded = places.groupBy("seed").agg(
            count_distinct(xxhash64("wanted", "n_words")).alias("crowd")
        )
        places = lookup(places, crowded.where(col("crowd") > rule.crowd), "seed")
        windows = (
            _explode_windows(places, rule)
            .where(
                "wanted[shift] IS NOT NULL AND wanted[shift + n_words - 1] IS NOT NULL"
            )
            .selectExpr(
                "item_id",
                "first_word AS item_word",
                "n_words",
                f"IF(crowd IS NULL, {_passage_hash_sql('wanted', '0', rule, 'shift')}, NULL) AS passage",
                "IF(crowd IS NULL, NULL, slice(wanted, shift + 1, n_words)) AS words",
            )
        )
        passages = _with_passage_hashes(windows.distinct(), rule).select(
            "passage", "item_id", "item_word"
        )
        distinct_seeds = places.selectExpr(
            "seed", "n_words", "IF(crowd IS NULL, wanted, NULL) AS wanted"
        ).distinct()
        self.seeds, self.passages = run_concurrently(
            benchmark.sparkSession,
            lambda: materialize(distinct_seeds),
            lambda: materialize(passages),
        )

    def hits(self, documents: DataFrame) -> DataFrame:
        """Each seed of a document that the benchmark has, with the words ``found`` around it, beside each of the few
        surroundings that are ``wanted``, or beside null if it is crowded.

        The corpus's seeds are probed during the scan against a bitmap of bounded size, and only hits travel on.
        """
        seeded = _explode_seeds(
            _words(documents, key_columns()), list(map(_seed_hash, self.masks))
        )
        probable = prefilter(seeded, self.seeds, "seed").withColumn(
            "found", _context_words(self.rule)
        )
        return lookup(probable.drop("words"), self.seeds, "seed", "inner")

    def matches(self, documents: DataFrame) -> DataFrame:
        """The windows of documents that overlap a ``passage``: the document's key, ``first_word`` (from 0),
        ``n_words``, the ``substitutions`` that it takes at most, and the ``least_item`` that holds the passage.
        """
        rule = self.rule

        def bits(test: str) -> Column:
            places = range(rule.lead + rule.window)
            return expr(
                " + ".join(f"IF({test.format(i=i)}, {1 << i}L, 0L)" for i in places)
            )

        aligned = bits(
            "found[{i}] IS NOT NULL AND (wanted IS NULL OR wanted[{i}] IS NOT NULL)"
        )
        compared = struct(
            aligned.alias("aligned"),
            bits("found[{i}] <> wanted[{i}]").alias("differing"),
        )
        tolerances = lit(
            [rule.tolerance(n_words) for n_words in range(rule.window + 1)]
        )
        windows = (
            _explode_windows(
                with_column_evaluated_once(self.hits(documents), "bits", compared), rule
            )
            .withColumn("covered", expr("shiftleft(shiftleft(1L, n_words) - 1, shift)"))
            .withColumn("substitutions", expr("bit_count(bits.differing & covered)"))
            .where("(bits.aligned & covered) = covered")
            .where(col("substitutions") <= tolerances[col("n_words")])
            .selectExpr(
                *DOCUMENT_KEY,
                "first_word",
                "n_words",
                "substitutions",
                f"IF(wanted IS NULL, NULL, {_passage_hash_sql('wanted', '0', rule, 'shift')}) AS passage",
                "IF(wanted IS NULL, slice(found, shift + 1, n_words), NULL) AS words",
            )
        )
        candidates = prefilter(
            _with_passage_hashes(windows.distinct(), rule), self.passages, "passage"
        )
        known = self.passages.groupBy("passage").agg(
            F.min("item_id").alias("least_item")
        )
        return (
            lookup(candidates, known, "passage", "inner")
            .withColumn("substitutions", expr("substitutions + bit_count(ignored)"))
            .drop("ignored")
        )


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Every overlap with every item, also where items share a passage: the document's key, ``item_id``,
    ``first_word`` (from 0), ``n_words`` and ``substitutions``."""
    index = BenchmarkIndex(benchmark, rule)
    return (
        lookup(index.matches(documents), index.passages, "passage", "inner")
        .groupBy(*DOCUMENT_KEY, "item_id", "item_word", "first_word", "n_words")
        .agg(F.min("substitutions").alias("substitutions"))
        .drop("item_word")
        .distinct()
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """For every input row: ``doc_id``, whether it is ``contaminated``, ``n_overlaps``, the number of its windows that
    overlap some item, the ``item_id`` and ``first_word`` of the earliest, and the ``n_words`` of the longest.

    Of items that tie, the least id is named. Texts without words, in either table, overlap nothing, and texts of any
    length are read whole. Rows with null or repeated ids are judged by their own text, and an item without an id counts
    like any other. Other columns are ignored. No documents give no rows, and an empty benchmark flags none.
    """
    found = (
        BenchmarkIndex(benchmark, rule)
        .matches(documents)
        .groupBy(*DOCUMENT_KEY, "first_word", "n_words")
        .agg(F.min("least_item").alias("item_id"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count("*").alias("n_overlaps"),
            F.min(struct("first_word", "item_id")).alias("earliest"),
            F.max("n_words").alias("n_words"),
        )
    )
    return join_on_key(documents.select(*key_columns()), found).selectExpr(
        "doc_id",
        "n_overlaps IS NOT NULL AS contaminated",
        "coalesce(n_overlaps, 0) AS n_overlaps",
        "earliest.item_id",
        "earliest.first_word",
        "n_words",
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The rows, with all their columns, that :func:`flag_contamination` finds clean."""
    return exclude_documents(
        documents, BenchmarkIndex(benchmark, rule).matches(documents)
    )
