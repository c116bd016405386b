"""An inverted index over set prefixes, probed with length and position filters that skip blocks of entries.

The later a shared shingle appears in a set's prefix, the fewer shingles remain to overlap, and the smaller the largest
set that can still match. Each entry stores that maximum size as ``reach``. A posting list is sorted by set size and,
within each block of equal size, by position. A probe therefore skips all blocks whose size exceeds its ``reach``,
and stops scanning each remaining block at the first entry whose ``reach`` is below the probe's size.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, desc, expr

from cohortwise.functions.arrays import column, concat_ranges
from cohortwise.llm.batches import slice_by_weight, rebatch_by_group
from cohortwise.llm.jaccard.shingles import PREFIX_OVERLAP
from cohortwise.llm.skew import prepare_join_side, tiled

# Longer posting lists are split into parts of about this many entries, and each pair of parts is probed by a task.
LIST_ENTRIES = 2000

_PAIR_BATCH_SIZE = 1 << 19


def find_candidate_families(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all family pairs (``a``, ``b``) that may have similar members, with the smaller id in ``a``."""
    entries = _build_inverted_index(prefixes, threshold)
    part_counts = (
        entries.groupBy("shingle")
        .agg(ceil(count("*") / LIST_ENTRIES).alias("parts"))
        .filter("parts > 1")
    )
    postings = tiled(
        entries.join(prepare_join_side(part_counts), "shingle", "left").fillna(
            {"parts": 1}
        ),
        spread_by="family",
    )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, ["shingle", "tile"]):
            families, sizes, sides = (
                column(batch, name) for name in ("family", "size", "side")
            )
            for left_idx, right_idx in probe_posting_lists(
                offsets, sizes, column(batch, "reach")
            ):
                in_tile = sides[left_idx] + sides[right_idx] == 0
                endpoints = families[left_idx[in_tile]], families[right_idx[in_tile]]
                yield pa.record_batch(
                    {
                        "a": np.minimum(*endpoints),
                        "b": np.maximum(*endpoints),
                        "size": sizes[right_idx[in_tile]],
                    }
                )

    sorted_postings = postings.repartition("shingle", "tile").sortWithinPartitions(
        "shingle", "tile", "size", desc("reach")
    )
    numerator, denominator = threshold.as_integer_ratio()
    has_min_overlap = f"count(*) >= {PREFIX_OVERLAP} OR {denominator}L * count(*) >= {numerator}L * min(size) AS enough"
    prefix_matches = sorted_postings.mapInArrow(
        probe_partition, "a bigint, b bigint, size int"
    )
    return (
        prefix_matches.groupBy("a", "b")
        .agg(expr(has_min_overlap))
        .filter("enough")
        .drop("enough")
    )


def probe_posting_lists(
    offsets: np.ndarray, sizes: np.ndarray, max_match_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of entry pairs in a posting list where each size is within the other's maximum match size.

    ``offsets`` delimits the lists, each sorted by ascending ``sizes`` and then by descending ``max_match_sizes``.
    """
    list_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    block_keys, block_starts, block_ids = np.unique(
        (list_ids << 32) + sizes, return_index=True, return_inverse=True
    )
    entry_keys = (block_ids << 32) - max_match_sizes
    n_following = offsets[list_ids + 1] - np.arange(len(list_ids)) - 1
    probe_indices = np.flatnonzero(n_following)
    for batch_slice in slice_by_weight(n_following[probe_indices], _PAIR_BATCH_SIZE):
        probes = probe_indices[batch_slice]
        block_stops = np.searchsorted(
            block_keys, (list_ids[probes] << 32) + max_match_sizes[probes], "right"
        )
        n_blocks = np.maximum(block_stops - block_ids[probes], 0)
        probes, blocks = np.repeat(probes, n_blocks), concat_ranges(
            block_ids[probes], n_blocks
        )
        starts = np.maximum(block_starts[blocks], probes + 1)
        n_matches = np.maximum(
            np.searchsorted(entry_keys, (blocks << 32) - sizes[probes], "right")
            - starts,
            0,
        )
        yield np.repeat(probes, n_matches), concat_ranges(starts, n_matches)


def _build_inverted_index(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per ``shingle`` and ``family``, with the members' minimum ``size`` and maximum ``reach``."""
    numerator, denominator = threshold.as_integer_ratio()
    max_overlap = f"least(size, size - place + {PREFIX_OVERLAP - 1})"
    max_match_size = f"int(least({denominator + numerator}L * {max_overlap} DIV {numerator} - size, {2**31 - 1})) AS reach"
    exploded = prefixes.selectExpr(
        "node", "family", "size", "posexplode(prefix) AS (place, shingle)"
    )
    entries = exploded.selectExpr("shingle", "node", "family", "size", max_match_size)
    singletons = entries.filter("family IS NULL").selectExpr(
        "shingle", "node AS family", "size", "reach"
    )
    family_entries = entries.filter("family IS NOT NULL").groupBy("shingle", "family")
    return singletons.unionByName(
        family_entries.agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
