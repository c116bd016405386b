"""A bitmap filter (Sandes, Teodoro and Melo, 2020) that prunes candidates before their sets are fetched.

Each shingle flips one bit of its set's bitmap. Shared shingles cancel out, so the Hamming distance between two bitmaps
is a lower bound on the size of the sets' symmetric difference, and the filter has no false negatives. A bitmap uses
one or two bits per shingle, compared with 64 for the full set.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortwise.llm.skew import compute_degrees, join_endpoints
from cohortwise.runtime import stage


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """Return a set's bitmap as 64-bit words. The length is a power of two so longer bitmaps fold onto shorter ones."""
    width = max(64, 1 << len(hashes).bit_length())
    flips = np.bincount(hashes & width - 1, minlength=width).astype(np.uint8)
    return np.packbits(flips & 1).view(np.int64)


def hamming_distance_expr(left: str, right: str) -> str:
    """Return a SQL expression for the Hamming distance between two bitmaps, XOR-folded to the shorter length."""
    width = f"least(size({left}), size({right}))"
    folded = (
        f"aggregate(sequence(word, size({bitmap_col}) - 1, {width}), 0L, (bits, place) -> bits ^ {bitmap_col}[place])"
        for bitmap_col in (left, right)
    )
    return f"aggregate(sequence(0, {width} - 1), 0, (total, word) -> total + bit_count({' ^ '.join(folded)}))"


def may_match_expr(leader_distance: str, threshold: Fraction) -> str:
    """Return a SQL predicate for whether members of ``first`` and ``second`` can match, given ``leader_distance``."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        f"{denominator + numerator}L * ({leader_distance} - first.radius - second.radius)"
        f" <= {denominator - numerator}L * (first.largest + second.largest)"
    )


def plausible_families(
    candidates: DataFrame, bitmaps: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate pairs (``a``, ``b``) not ruled out by the ``size`` and ``bitmap`` of their leaders."""
    bounds = members.groupBy("family").agg(
        F.max("size").alias("largest"), expr("max(size(delta)) AS radius")
    )
    summary_expr = "struct(bitmap, coalesce(largest, size) AS largest, coalesce(radius, 0) AS radius) AS value"
    summaries = bitmaps.join(compute_degrees(candidates, "family"), "family").join(
        bounds, "family", "left"
    )
    pairs = join_endpoints(
        candidates,
        stage(summaries.selectExpr("family", "weight", summary_expr)),
        "family",
    )
    return pairs.filter(
        may_match_expr(
            hamming_distance_expr("first.bitmap", "second.bitmap"), threshold
        )
    ).select("a", "b")
