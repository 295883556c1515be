"""Deterministic, size-limited sampling of classifier training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def sample_by_hash(
    df: DataFrame, n_rows: int, sample_size: int, *keys: str
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest key hashes, regardless of partitioning.

    ``df`` must have ``n_rows`` rows with distinct ``keys``. A sorted limit alone would collect ``sample_size`` rows
    from every task, so rows whose hashes are almost certainly too large are filtered out first.
    """
    scaled_hash = xxhash64(*keys) / 2.0**64 + 0.5
    return (
        df.where(scaled_hash * n_rows <= sample_size + 8 * sample_size**0.5 + 30)
        .orderBy(scaled_hash)
        .limit(sample_size)
    )
