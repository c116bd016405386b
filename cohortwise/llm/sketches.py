"""Sign sketches (SimHash; Charikar, 2002): compact signatures that separate dissimilar vectors from candidate matches.

Each bit records which side of a random hyperplane a vector lies on. Two vectors at angle t differ in each bit
independently with probability t / pi, so the probability that a similar pair differs in many bits is a binomial tail.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa

from cohortwise.llm.batches import get_text_buffers

SKETCH_BITS = 256


@dataclass(frozen=True)
class SignSketches:
    """Sketches generated from ``seed``. Two are close if their Hamming distance is at most ``most_differing``."""

    most_differing: int
    seed: int

    @classmethod
    def sized_for(cls, threshold: float, max_miss_rate: float, seed: int) -> Self:
        """Choose the smallest Hamming cutoff with a false negative rate <= ``max_miss_rate`` at cosine ``threshold``."""
        flip_prob = math.acos(threshold) / math.pi
        tail_prob = 0.0
        for distance in range(SKETCH_BITS, -1, -1):
            tail_prob += (
                math.comb(SKETCH_BITS, distance)
                * flip_prob**distance
                * (1 - flip_prob) ** (SKETCH_BITS - distance)
            )
            if tail_prob > max_miss_rate:
                break
        return cls(distance, seed)

    def of(self, unit_vectors: np.ndarray) -> pa.BinaryArray:
        """Sketch unit vectors. Vectors and hyperplanes are quantised, so the bits are identical on every machine."""
        sign_bits = (
            np.rint(unit_vectors * 2**24)
            @ _generate_hyperplanes(unit_vectors.shape[1], self.seed)
            > 0
        )
        return pa.array(map(bytes, np.packbits(sign_bits, axis=1)), pa.binary())

    def are_close(self, left: pa.BinaryArray, right: pa.BinaryArray) -> np.ndarray:
        """Return a boolean matrix marking the pairs of ``left`` and ``right`` sketches that are candidate matches."""
        return (
            _unpack_signs(left) @ _unpack_signs(right).T
            >= SKETCH_BITS - 2 * self.most_differing
        )


@lru_cache(maxsize=8)
def _generate_hyperplanes(dimensions: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng([seed, dimensions, SKETCH_BITS])
    return np.rint(rng.standard_normal((dimensions, SKETCH_BITS)) * 2**12)


def _unpack_signs(sketches: pa.BinaryArray) -> np.ndarray:
    return (
        np.unpackbits(get_text_buffers(sketches)[0])
        .reshape(-1, SKETCH_BITS)
        .astype(np.float32)
        * 2
        - 1
    )
