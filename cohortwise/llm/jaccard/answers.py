"""Exact similarities between the members of two families, derived from a single comparison of their leaders.

If x differs from its leader by the set X, y from its leader by Y, and the two leaders by G, then x and y differ
in the shingles that appear in an odd number of X, Y and G. Only the leaders' sets are ever compared in full.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from cohortwise.llm.components import find_local_components
from cohortwise.llm.jaccard.bitmaps import may_match_expr
from cohortwise.llm.jaccard.families import symmetric_difference_expr
from cohortwise.llm.jaccard.shingles import ShingleSets
from cohortwise.llm.skew import (
    compute_degrees,
    join_endpoints,
    join_lookup,
    join_salted,
)
from cohortwise.runtime import get_parallelism, stage

# Families are split into blocks of about BLOCK_MEMBERS members, or fewer if their deltas exceed BLOCK_SHINGLES.
BLOCK_MEMBERS = 256
BLOCK_SHINGLES = 100_000

_COLUMN_BATCH_SIZE = 4096
_EDGE_BATCH_SIZE = 1 << 16


def find_similar_pairs(
    candidates: DataFrame, nodes: DataFrame, members: DataFrame, sets: ShingleSets
) -> DataFrame:
    """Return every pair of similar nodes as ``set_a`` (the smaller id), ``set_b``, ``n_shared`` and ``n_union``."""
    threshold = sets.threshold

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            (
                left.field("node").to_numpy()[left_idx],
                right.field("node").to_numpy()[right_idx],
                n_shared,
                n_union,
            )
            for left, right, left_idx, right_idx, n_shared, n_union in _iter_tile_matches(
                batches, threshold
            )
        )
        return _to_record_batches(pairs, ["a", "b", "n_shared", "n_union"])

    tiles = _tiles(candidates, nodes, members, sets, skip_connected=False)
    pairs = tiles.mapInArrow(
        emit_pairs, "a bigint, b bigint, n_shared bigint, n_union bigint"
    )
    return pairs.selectExpr(
        "least(a, b) AS set_a", "greatest(a, b) AS set_b", "n_shared", "n_union"
    )


def find_spanning_edges(
    candidates: DataFrame, nodes: DataFrame, members: DataFrame, sets: ShingleSets
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as the full similarity graph.

    A member that matches its leader is represented by the leader's id. Such members need not be compared with
    each other, so the cost for a tight group of near-duplicates is linear in its size.
    """
    threshold = sets.threshold

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forests = (
            _build_spanning_forest(
                left.field("anchor").to_numpy(),
                right.field("anchor").to_numpy(),
                left_idx,
                right_idx,
            )
            for left, right, left_idx, right_idx, _, _ in _iter_tile_matches(
                batches, threshold
            )
        )
        return _to_record_batches(forests, ["a", "b"])

    return _tiles(candidates, nodes, members, sets, skip_connected=True).mapInArrow(
        emit_edges, "a bigint, b bigint"
    )


def compute_distances_from_deltas(
    left: pa.ListArray, right: pa.ListArray, leader_delta: np.ndarray
) -> np.ndarray:
    """Return the matrix of symmetric difference sizes between the left and right members.

    ``left`` and ``right`` hold each member's delta from its leader; ``leader_delta`` is the delta between the leaders.
    """
    member_indices = [
        np.repeat(np.arange(len(deltas)), deltas.value_lengths())
        for deltas in (left, right)
    ]
    shingles = [deltas.flatten().to_numpy() for deltas in (left, right)]
    adjustments = [
        (
            np.bincount(member_idx, 1 - 2 * np.isin(hashes, leader_delta), len(deltas))
            if len(hashes)
            else np.zeros(len(deltas))
        )
        for member_idx, hashes, deltas in zip(member_indices, shingles, (left, right))
    ]
    distances = len(leader_delta) + np.add.outer(*adjustments)
    shared_shingles = np.intersect1d(*shingles)
    for start in range(0, len(shared_shingles), _COLUMN_BATCH_SIZE):
        columns = shared_shingles[start : start + _COLUMN_BATCH_SIZE]
        indicators = [
            np.zeros((len(deltas), len(columns)), np.float32)
            for deltas in (left, right)
        ]
        for matrix, member_idx, hashes in zip(indicators, member_indices, shingles):
            in_batch = np.isin(hashes, columns)
            matrix[member_idx[in_batch], np.searchsorted(columns, hashes[in_batch])] = 1
        distances -= (
            indicators[0]
            * np.where(np.isin(columns, leader_delta), np.float32(-2), np.float32(2))
            @ indicators[1].T
        )
    return distances.astype(np.int64)


def _tiles(
    candidates: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    sets: ShingleSets,
    skip_connected: bool,
) -> DataFrame:
    """Return the block pairs to compare (``left``, ``right``) and their leaders' symmetric difference (``gap``)."""
    leaders = nodes.join(compute_degrees(candidates, "node"), "node")
    leader_sets = stage(sets.of(leaders.selectExpr("key", "node AS family", "weight")))
    singletons = leader_sets.join(
        members.filter("node = family"), "family", "left_anti"
    ).selectExpr(
        "family",
        "family AS node",
        "size(shingles) AS size",
        "array() AS delta",
        "true AS linked",
    )
    isolated = _find_isolated_members(members, sets.threshold).withColumn(
        "is_loner", lit(True)
    )
    families, blocks = _blocks(
        members.unionByName(singletons)
        .join(isolated, "node", "left")
        .fillna({"is_loner": False})
    )

    summary_expr = (
        "struct(family, shingles, largest, radius, linked_blocks, blocks) AS value"
    )
    summaries = leader_sets.join(families.drop("weight"), "family").selectExpr(
        "family", "weight", summary_expr
    )
    leader_delta_expr = (
        f"{symmetric_difference_expr('first.shingles', 'second.shingles')} AS gap"
    )
    numerator, denominator = sets.threshold.as_integer_ratio()
    cross_family = (
        join_endpoints(candidates, summaries, "family")
        .selectExpr(
            "first",
            "second",
            "size(first.shingles) + size(second.shingles) AS sizes",
            leader_delta_expr,
        )
        .filter(may_match_expr("size(gap)", sets.threshold))
        .selectExpr(
            *(
                f"{side}.{name}"
                for side in ("first", "second")
                for name in ("family", "linked_blocks", "blocks")
            ),
            "gap",
            f"{denominator + numerator}L * size(gap) <= {denominator - numerator}L * sizes",
        )
    )
    within_family = families.filter("weight > 1").selectExpr(
        "family",
        "linked_blocks",
        "sociable_blocks",
        "family",
        "linked_blocks",
        "blocks",
        "array()",
        "true",
    )
    columns = (
        "family",
        "own_linked",
        "own_blocks",
        "other",
        "other_linked",
        "other_blocks",
        "gap",
        "linked",
    )
    pairs = cross_family.toDF(*columns).union(within_family.toDF(*columns))

    start_block = "if(family = other, block, 0)"
    if skip_connected:
        # Block 0 holds the leader, so comparing both families' block 0 is enough to connect them if the leaders match.
        n_connected = "if(linked AND block < own_linked, other_linked, 0)"
        leader_block = f"if(block = 0 AND family != other AND {n_connected} > 0, array(0L), array())"
        start_block = f"greatest({start_block}, {n_connected})"
    else:
        leader_block = "array()"
    partner_blocks = f"concat({leader_block}, if({start_block} < other_blocks, sequence({start_block}, other_blocks - 1), array()))"
    return (
        pairs.selectExpr("*", "explode(sequence(0L, own_blocks - 1)) AS block")
        .selectExpr(
            "gap", "family", "block", "other", f"explode({partner_blocks}) AS partner"
        )
        .repartition(get_parallelism(members.sparkSession))
        .join(blocks, ["family", "block"])
        .selectExpr("gap", "members AS left", "other AS family", "partner AS block")
        .join(blocks, ["family", "block"])
        .selectExpr("left", "members AS right", "gap")
    )


def _find_isolated_members(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``node`` in a large family that does not match its leader and cannot match another such node.

    A shingle unique to one member's delta adds to its distance from the other members. An isolated member, such as
    a page with unique text in a shared template, has so many of these that twice the count rules out a match.
    """
    unlinked = members.filter("NOT linked")
    large_families = (
        unlinked.groupBy("family")
        .agg(F.count("*").alias("weight"))
        .filter(col("weight") > BLOCK_MEMBERS)
    )
    entries = join_lookup(
        unlinked, large_families, "family", spread_by="node"
    ).withColumn("shingle", explode("delta"))
    shingle_stats = entries.groupBy("family", "shingle").agg(
        F.min("node"), F.min("size"), F.count("*")
    )
    unique_counts = (
        shingle_stats.toDF("family", "shingle", "node", "size", "uses")
        .filter("uses = 1")
        .groupBy("node", "size")
        .count()
    )
    numerator, denominator = threshold.as_integer_ratio()
    return stage(
        unique_counts.filter(
            f"{denominator + numerator}L * count > {denominator - numerator}L * size"
        ).select("node")
    )


def _blocks(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-family statistics and member blocks, with members matching the leader first and isolated ones last."""

    def block_count_expr(condition: str) -> str:
        load = (
            f"greatest(1D / {BLOCK_MEMBERS}, least(1D, size(delta) / {BLOCK_SHINGLES}))"
        )
        return f"ceil(sum(if({condition}, {load}, 0D)))"

    non_isolated_blocks = f"{block_count_expr('linked')} + {block_count_expr('NOT linked AND NOT is_loner')}"
    families = stage(
        members.groupBy("family").agg(
            F.count("*").alias("weight"),
            F.max("size").alias("largest"),
            expr("max(size(delta)) AS radius"),
            expr(f"{block_count_expr('linked')} AS linked_blocks"),
            expr(f"{non_isolated_blocks} AS sociable_blocks"),
            expr(f"{non_isolated_blocks} + {block_count_expr('is_loner')} AS blocks"),
        )
    )
    block = expr(
        "CASE WHEN node = family THEN 0 WHEN linked THEN pmod(xxhash64(node), linked_blocks)"
        " WHEN is_loner THEN sociable_blocks + pmod(xxhash64(node), blocks - sociable_blocks)"
        " ELSE linked_blocks + pmod(xxhash64(node), sociable_blocks - linked_blocks) END AS block"
    )
    member_expr = "struct(node, if(linked, family, node) AS anchor, size, delta)"
    members_by_block = join_salted(
        members, families, "family", spread_by="node"
    ).groupBy("family", block)
    return families, stage(
        members_by_block.agg(expr(f"collect_list({member_expr}) AS members"))
    )


def _iter_tile_matches(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple]:
    """For each tile with matches, yield both blocks, the matching indices, and the intersection and union sizes."""
    for batch in batches:
        for left, right, leader_delta in zip(
            batch["left"], batch["right"], batch["gap"]
        ):
            left, right = left.values, right.values
            distances = compute_distances_from_deltas(
                left.field("delta"),
                right.field("delta"),
                leader_delta.values.to_numpy(),
            )
            n_shared = (
                np.add.outer(left.field("size"), right.field("size"), dtype=np.int64)
                - distances
            ) // 2
            is_match = threshold.denominator * n_shared >= threshold.numerator * (
                n_shared + distances
            )
            if left.field("node").equals(right.field("node")):
                is_match = np.triu(is_match, 1)
            if is_match.any():
                yield left, right, *np.nonzero(is_match), n_shared[is_match], (
                    n_shared + distances
                )[is_match]


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Reduce the edges (``left[first]``, ``right[second]``) to one from each node to its component's smallest node."""
    nodes, inverse = np.unique(np.concatenate((left, right)), return_inverse=True)
    roots = nodes[
        find_local_components(inverse[first], inverse[len(left) + second], len(nodes))
    ]
    return nodes[roots != nodes], roots[roots != nodes]


def _to_record_batches(
    chunks: Iterable[tuple[np.ndarray, ...]], names: list[str]
) -> Iterator[pa.RecordBatch]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk[0]) + 1
        if count >= _EDGE_BATCH_SIZE:
            yield pa.record_batch(list(map(np.concatenate, zip(*buffer))), names)
            buffer, count = [], 0
    if buffer:
        yield pa.record_batch(list(map(np.concatenate, zip(*buffer))), names)
