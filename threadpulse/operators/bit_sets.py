"""Exact overlaps between sets encoded as bitmasks (``bits``), without an all-pairs comparison.

Joining on individual elements is not selective for dense sets, since nearly every pair shares any given element.

* To find the sets missing at most d elements of a query set, split the bitmask into bytes and distribute a budget of
  d + 1 across them in any way. By the pigeonhole principle, some byte is missing fewer elements than its budget. A
  byte's value is therefore a *signature* that serves as a join key and tests up to eight elements at once.
* Counting pairs by overlap does not require enumerating them. A subset-sum (zeta) transform gives the number of sets
  containing each bitmask, and products of those counts give the number of pairs that share at least those bits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, explode, expr, lit, pmod, xxhash64

from threadpulse.operators.relational import lookup, repartition_for_fanout

BYTES = 8

# Each task transforms the 2 ** TASK_BITS bitmasks that share the same high bits.
TASK_BITS = 18


def _byte_expr(bits: str, byte_index: int | str) -> str:
    return f"(shiftright({bits}, 8 * {byte_index}) & 255)"


def _within_byte_budget(byte_index: int | str, candidate_byte: str) -> str:
    return f"bit_count({_byte_expr('bits', byte_index)} & ~{candidate_byte}) < tokens[{byte_index}]"


def _with_byte_budgets(queries: DataFrame) -> DataFrame:
    """Allocate per-byte budgets (``tokens``) round-robin from the highest byte, capped at each byte's bit count."""
    eligible_bytes = f"filter(sequence({BYTES - 1}, 0), part -> bit_count({_byte_expr('bits', 'part')}) > turn)"
    total_budget = "greatest(bit_count(bits) + 1 - greatest(floor, 1), 0)"
    allocations = f"slice(flatten(transform(sequence(0, 7), turn -> {eligible_bytes})), 1, {total_budget})"
    byte_budgets = f"transform(sequence(0, {BYTES - 1}), part -> size(filter(dealt, holder -> holder = part)))"
    return queries.withColumn(
        "dealt", expr(f"explode(array({allocations}))")
    ).withColumn("tokens", expr(byte_budgets))


def signature_join(
    queries: DataFrame, candidates: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return unique candidate pairs that match on ``keys``, including every pair whose ``bits`` and ``their_bits``
    overlap by at least the query's ``floor`` (minimum 1). The result may contain false positives.

    To avoid skew on common signatures, candidates are salted (``lane``) into groups of about ``rows_per_salt``.
    """
    join_keys = [*keys, "part", "signature"]
    byte_indices = explode(lit(list(range(BYTES))))
    candidates = candidates.withColumn("part", byte_indices).withColumn(
        "signature", expr(_byte_expr("their_bits", "part"))
    )
    candidates = candidates.where("signature > 0")
    salt_counts = candidates.groupBy(*join_keys).agg(
        ceil(count("*") / rows_per_salt).alias("lanes")
    )
    salted_candidates = lookup(candidates, salt_counts, join_keys, "inner").withColumn(
        "lane", pmod(xxhash64(*candidates.columns), "lanes")
    )
    probes = (
        _with_byte_budgets(queries)
        .withColumn("part", byte_indices)
        .where("tokens[part] > 0")
        .withColumn("signature", expr("explode(sequence(1L, 255L))"))
        .where(_within_byte_budget("part", "signature"))
    )
    probes = lookup(probes.drop("dealt"), salt_counts, join_keys, "inner")
    probes = probes.withColumn("lane", expr("explode(sequence(0L, lanes - 1))")).drop(
        "lanes"
    )
    matches_earlier_byte = " OR ".join(
        f"({n} < part AND {_within_byte_budget(n, _byte_expr('their_bits', n))})"
        for n in range(BYTES - 1)
    )
    pairs = repartition_for_fanout(probes, *join_keys, "lane").join(
        salted_candidates.drop("lanes"), [*join_keys, "lane"]
    )
    return pairs.where(f"NOT ({matches_earlier_byte})").drop(
        "part", "signature", "lane", "tokens"
    )


def pairs_sharing_at_least(sets: DataFrame, bit_kinds: Sequence[bool]) -> DataFrame:
    """Count the pairs sharing each combination of ``i`` true-kind and ``j`` false-kind bits, and sum the counts per
    (``i``, ``j``) as ``n_pairs``.

    ``bit_kinds`` has one entry per bit. Each row of ``sets`` represents ``n_left`` sets on the left side of a pair
    and ``n_right`` on the right. Pairs in which neither row is ``wanted`` are excluded.
    """
    n_low_bits = min(len(bit_kinds), TASK_BITS)
    true_mask = sum(kind << bit for bit, kind in enumerate(bit_kinds))
    output_schema = pa.schema(
        {"i": pa.int32(), "j": pa.int32(), "n_pairs": pa.decimal128(38)}
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def count_pairs(group: pa.Table) -> pa.Table:
        counts = np.zeros((2, 2, 1 << n_low_bits), np.int64)
        for side, name in enumerate(("n_left", "n_right")):
            counts[
                side, group["wanted"].to_numpy().astype(int), group["low"].to_numpy()
            ] = group[name].to_numpy()
        for bit in range(n_low_bits):
            halves = counts.reshape(-1, 2, 1 << bit)
            halves[:, 0] += halves[:, 1]
        fits_int64 = int(counts[..., 0].sum()) ** 2 << n_low_bits < 2**63
        (left, wanted_left), (right, wanted_right) = (
            counts if fits_int64 else counts.astype(object)
        )
        masks = np.arange(1 << n_low_bits) | group["high"][0].as_py() << n_low_bits
        sums = np.zeros((len(bit_kinds) + 1, len(bit_kinds) + 1), left.dtype)
        flat_indices = np.bitwise_count(masks & true_mask).astype(int) * len(
            sums
        ) + np.bitwise_count(masks & ~true_mask)
        np.add.at(
            sums.ravel(),
            flat_indices,
            wanted_left * (right + wanted_right) + left * wanted_right,
        )
        i, j = np.nonzero(sums)
        return pa.table([i, j, sums[i, j].tolist()], output_schema)

    mask_counts = (
        sets.withColumn(
            "high", expr(f"explode(sequence(0L, shiftright(bits, {n_low_bits})))")
        )
        .where(f"(high & ~shiftright(bits, {n_low_bits})) = 0")
        .groupBy("high", expr(f"bits & {(1 << n_low_bits) - 1} AS low"), "wanted")
        .agg(F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right"))
    )
    return (
        repartition_for_fanout(mask_counts, "high")
        .groupBy("high")
        .applyInArrow(count_pairs, "i int, j int, n_pairs decimal(38)")
    )
