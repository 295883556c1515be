"""Binary vector quantization with unbiased inner product estimates and error bounds (RaBitQ; Gao and Long, 2024).

A unit vector is randomly rotated, and the signs of its components form its binary *code*. Interpreted as the unit
vector ``c = signs / sqrt(width)``, the code has inner product ``factor`` with the vector it encodes. For any other
unit vector q with cosine similarity t, ``<c, q> / factor`` is an unbiased estimator of t. Its error is

    sqrt(1 - factor ** 2) / factor * sqrt(1 - t ** 2) * X,

where X is one coordinate of a random unit vector in ``width - 1`` dimensions. The query vector q is stored as its
sign bits plus a 4-bit quantized magnitude per component.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Vectors are zero-padded to a multiple of this width so the error bound stays tight for low-dimensional inputs.
WORD_BITS = 64

_MAX_QUANTIZATION_LEVEL = 15


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Prescaling by a power of two avoids overflow when squaring."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return the first rows of a uniformly random orthogonal matrix, so one multiplication both pads and rotates."""
    width = -(-dimensions // WORD_BITS) * WORD_BITS
    q, r = np.linalg.qr(
        np.random.default_rng([seed, dimensions]).standard_normal((width, dimensions))
    )
    return (q * np.sign(np.diag(r))).T


class QuantizedVectors(NamedTuple):
    """Quantized vectors, one per row: packed ``signs`` with their correction ``factor``, magnitude ``levels`` in
    multiples of ``step`` (packed two per byte), and ``blur``, the L2 norm of the magnitude quantization error.
    """

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray
    blur: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, seed: int) -> QuantizedVectors:
        rotated = unit_vectors @ _random_rotation(unit_vectors.shape[1], seed)
        magnitudes = np.abs(rotated)
        step = magnitudes.max(axis=1) / _MAX_QUANTIZATION_LEVEL
        levels = np.rint(magnitudes / step[:, None]).astype(np.uint8)
        return cls(
            signs=np.packbits(rotated >= 0, axis=1),
            factor=(magnitudes.sum(axis=1) / np.sqrt(rotated.shape[1])).astype(
                np.float32
            ),
            levels=levels[:, 0::2] << 4 | levels[:, 1::2],
            step=step.astype(np.float32),
            blur=np.linalg.norm(magnitudes - levels * step[:, None], axis=1).astype(
                np.float32
            ),
        )

    def take(self, row_indices: np.ndarray) -> QuantizedVectors:
        return QuantizedVectors(*(column[row_indices] for column in self))

    def _directions(self) -> np.ndarray:
        return np.unpackbits(self.signs, axis=1).astype(np.float32) * 2 - 1

    def estimates(self, queries: QuantizedVectors) -> np.ndarray:
        """Estimate pairwise cosine similarities between these vectors, using their binary codes, and ``queries``."""
        signs = self._directions()
        levels = np.stack(
            [queries.levels >> 4, queries.levels & _MAX_QUANTIZATION_LEVEL], axis=2
        ).reshape(len(queries.step), -1)
        scaled_codes = signs / (
            self.factor[:, None] * np.float32(np.sqrt(signs.shape[1]))
        )
        return scaled_codes @ (queries._directions() * levels * queries.step[:, None]).T

    def may_reach(
        self, queries: QuantizedVectors, threshold: float, z_score: float
    ) -> np.ndarray:
        """Return a mask of the pairs whose upper confidence bound on cosine similarity is at least ``threshold``.

        For a pair at or above the threshold, the false negative rate is below ``P(Z > z_score)`` for standard normal Z.
        """
        coordinate_bound = min(1, z_score / np.sqrt(self.signs.shape[1] * 8 - 1))
        error_bound = (
            np.sqrt(np.maximum(1 - self.factor**2, 0) * (1 - threshold**2))
            / self.factor
            * np.float32(coordinate_bound)
        )
        return (
            self.estimates(queries) + queries.blur / self.factor.min()
            >= (threshold - error_bound)[:, None]
        )


@lru_cache(maxsize=4)
def _random_hyperplanes(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions, count]).standard_normal(
        (dimensions, count)
    )


def compute_band_keys(
    unit_vectors: np.ndarray, n_bands: int, n_bits: int, seed: int
) -> np.ndarray:
    """Compute an LSH key per vector and band from the signs of ``n_bits`` random projections (Charikar, 2002).

    Two vectors at angle ``a`` collide in a given band with probability ``(1 - a / pi) ** n_bits``.
    """
    sign_bits = (
        unit_vectors
        @ _random_hyperplanes(unit_vectors.shape[1], n_bands * n_bits, seed)
        >= 0
    )
    return sign_bits.reshape(len(unit_vectors), n_bands, n_bits) @ (
        1 << np.arange(n_bits, dtype=np.int32)
    )
