"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

Unit vectors with cosine similarity c are sqrt(2 - 2c) apart, so similar vectors tend to fall into the same interval of
a Gaussian projection. Several projections are combined into a bucket key, and multiple hash tables improve recall.

The number of tables grows with the data, so they store 32-byte ``sketches`` instead of full vectors. Vectors that
share a bucket and have similar sketches are grouped into candidate components. Only those vectors are fetched, and
their exact cosine similarities are computed in tiles. Very large components are split by bucket again, with each pair
counted only in the first table where it collides. Tiles can therefore emit counts and a spanning forest without ever
materialising the pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from cohortwise.functions.arrays import column, groups
from cohortwise.llm.batches import slice_by_weight, build_list_array, rebatch_by_group
from cohortwise.llm.components import find_connected_components, find_local_components
from cohortwise.llm.sketches import SKETCH_BITS, SignSketches
from cohortwise.llm.skew import join_lookup, prepare_join_side, tiled
from cohortwise.runtime import stage

# Larger buckets are split into parts of about this many vectors; each pair of parts forms a tile.
PART_VECTORS = 512

# Interval width, as a multiple of the maximum distance between matching vectors.
_WIDTH_IN_RADII = 4
_MIN_PROJECTIONS = 4
_VALUES_PER_BATCH = 1 << 20

# Fraction of the false-negative budget (1 - recall) allocated to the sketches; the hash tables get the rest.
_SKETCH_SHARE = 0.1


@dataclass(frozen=True)
class StableHashes:
    """``n_tables`` LSH functions, each with ``n_projections`` Gaussian projections quantised to bins of ``width``."""

    width: float
    n_projections: int
    n_tables: int
    seed: int
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> "StableHashes":
        """Choose enough projections to limit unrelated vectors to one part per bucket, and tables to meet ``recall``."""
        radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = _WIDTH_IN_RADII * radius
        n_required = math.log(
            PART_VECTORS / max(n_vectors, 1),
            compute_collision_probability(math.sqrt(2), width),
        )
        n_projections = max(_MIN_PROJECTIONS, math.ceil(n_required))
        miss_rate = 1 - compute_collision_probability(radius, width) ** n_projections
        return cls(
            width, n_projections, math.ceil(math.log(1 - recall, miss_rate)), seed
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each unit vector in each hash table.

        Vectors and projection directions are rounded to binary fractions so that their dot products are exact.
        This makes bucket assignment deterministic across batches and machines.
        """
        directions, shifts, weights = self._functions(unit_vectors.shape[1])
        bins = np.floor(
            (np.rint(unit_vectors * 2**24) / 2**24 @ directions + shifts) / self.width
        ).astype(np.int64)
        return (
            (bins * weights)
            .reshape(len(unit_vectors), self.n_tables, self.n_projections)
            .sum(axis=2)
        )

    def _functions(self, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            count = self.n_tables * self.n_projections
            directions = (
                np.rint(rng.standard_normal((dimensions, count)) * 2**12) / 2**12
            )
            shifts = rng.uniform(0, self.width, count)
            weights = rng.integers(2**63, size=count)
            self._drawn[dimensions] = directions, shifts, weights
        return self._drawn[dimensions]


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    recall: float = 0.9999,
    seed: int = 0,
) -> DataFrame:
    """Match (``vec_id``, ``embedding``) rows whose double-precision cosine similarity is at least ``threshold``.

    Vectors are compared only if they have the same dimension and, if ``within`` is given, the same non-null value in
    that column. Vectors that are null, zero, or contain a null or non-finite component never match. A pair exactly at
    the threshold is found with probability at least ``recall``. More similar pairs are more likely to be found, and
    exact duplicates always are.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest id in its connected component, nulls last) and ``kept`` (whether it has that id).
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    is_valid = "label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    fingerprint = (
        "struct(xxhash64(label, vector) AS low, xxhash64(vector, label, 1) AS high)"
    )
    label = (col(within) if within else lit(0)).alias("label")
    rows = embeddings.select("vec_id", label, col("embedding").alias("vector"))
    rows = rows.selectExpr(
        "*", f"coalesce({is_valid}, false) AS usable", f"{fingerprint} AS fingerprint"
    )
    grouped = rows.filter("usable").groupBy(
        "fingerprint", expr("xxhash64(label, size(vector)) AS scope"), "vector"
    )
    distinct_vectors = grouped.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = stage(distinct_vectors.withColumn("node", monotonically_increasing_id()))

    max_scope_size = nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    sketch_miss_rate = _SKETCH_SHARE * (1 - recall)
    hashes = StableHashes.sized_for(
        max_scope_size, threshold, recall + sketch_miss_rate, seed
    )
    sketches = SignSketches.sized_for(threshold, sketch_miss_rate, seed)
    neighbours = nodes.join(
        prepare_join_side(_find_candidate_components(nodes, hashes, sketches)), "node"
    )
    matches = stage(_verify_candidates(neighbours, hashes, sketches, threshold))
    duplicates = stage(
        nodes.join(
            matches.groupBy("node").agg(F.sum("others").alias("others")), "node", "left"
        )
        .filter("copies > 1 OR others > 0")
        .join(
            find_connected_components(matches.selectExpr("node AS a", "root AS b")),
            "node",
            "left",
        )
        .selectExpr(
            "fingerprint",
            "copies",
            "first_id",
            "others",
            "coalesce(root, node) AS root",
        )
    )
    components = duplicates.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("weight")
    )
    component_lookup = join_lookup(
        duplicates, components, "root", spread_by="fingerprint"
    ).selectExpr(
        "fingerprint",
        "copies AS weight",
        "copies - 1 + coalesce(others, 0) AS n_links",
        "component_id",
    )
    annotated_rows = join_lookup(
        rows.filter("usable"),
        component_lookup,
        "fingerprint",
        spread_by="vec_id",
        how="left",
    )
    return annotated_rows.unionByName(
        rows.filter("NOT usable"), allowMissingColumns=True
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
    )


def compute_collision_probability(distance: float, width: float) -> float:
    """Return the probability that one projection maps two points ``distance`` apart to the same interval."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


def _find_candidate_components(
    nodes: DataFrame, hashes: StableHashes, sketches: SignSketches
) -> DataFrame:
    """Return each ``node`` that may have a match, with the ``root`` and ``size`` of its candidate component.

    Candidate components are the connected components of pairs that share a bucket and have similar sketches.
    """

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, ["bucket", "tile"]):
            roots = np.concatenate(
                [
                    i + _find_tile_roots(batch[i:j], sketches)
                    for i, j in pairwise(offsets)
                ]
            )
            edges = pa.record_batch(
                {"a": batch["node"], "b": batch["node"].take(roots)}
            )
            yield edges.filter(roots != np.arange(len(batch)))

    entries = _explode_to_shared_buckets(
        nodes.select("node", "scope", "vector"), hashes, sketches, within="scope"
    )
    tiles = tiled(
        entries.select("bucket", "parts", "node", "sketch"), spread_by="node"
    ).repartition("bucket", "tile")
    edges = tiles.sortWithinPartitions("bucket", "tile", "side", "node").mapInArrow(
        emit_edges, "a bigint, b bigint"
    )
    roots = find_connected_components(edges)
    sizes = (
        roots.groupBy("root")
        .agg(expr("count(*) + 1 AS size"))
        .withColumn("weight", col("size"))
    )
    return join_lookup(
        roots.unionByName(sizes.selectExpr("root AS node", "root")),
        sizes,
        "root",
        spread_by="node",
    )


def _verify_candidates(
    neighbours: DataFrame,
    hashes: StableHashes,
    sketches: SignSketches,
    threshold: float,
) -> DataFrame:
    """Return, per tile and matched ``node``, its match count including duplicates (``others``) and local ``root``.

    Each candidate component is treated as one bucket, unless tiling it would replicate a vector more times than
    there are hash tables.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(
            batches, ["bucket", "scope", "table", "tile"]
        ):
            tiles = (batch[start:stop] for start, stop in pairwise(offsets))
            if summaries := [
                summary
                for tile in tiles
                if (summary := _summarise_tile_edges(tile, hashes, threshold))
            ]:
                yield pa.concat_batches(summaries)

    node_cols = ["node", "copies", "scope", "vector"]
    is_small = col("size") <= PART_VECTORS * hashes.n_tables
    parts_expr = f"ceil(size / {PART_VECTORS}) AS parts"
    small = neighbours.filter(is_small).selectExpr(
        *node_cols, "0 AS table", "root AS bucket", parts_expr
    )
    large = _explode_to_shared_buckets(
        neighbours.filter(~is_small).select(*node_cols, "root"),
        hashes,
        sketches,
        within="root",
    )
    tiles = tiled(
        small.union(large.select(small.columns)), spread_by="node"
    ).repartition("bucket", "tile")
    sorted_tiles = tiles.sortWithinPartitions(
        "bucket", "scope", "table", "tile", "side", "node"
    )
    return sorted_tiles.mapInArrow(
        compare_tiles, "node bigint, others bigint, root bigint"
    )


def _explode_to_shared_buckets(
    vectors: DataFrame, hashes: StableHashes, sketches: SignSketches, within: str
) -> DataFrame:
    """Explode rows by hash ``table``, adding ``sketch``, ``bucket`` and its ``parts`` count; drop singleton buckets."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions, row_idx in groups(
                batch["vector"].value_lengths().to_numpy()
            ):
                row_sizes = np.full(
                    len(row_idx),
                    dimensions + hashes.n_tables * hashes.n_projections + SKETCH_BITS,
                )
                for row_slice in slice_by_weight(row_sizes, _VALUES_PER_BATCH):
                    rows = batch.take(row_idx[row_slice])
                    unit_vectors = _normalise_vectors(rows["vector"])
                    buckets = build_list_array(
                        hashes.buckets(unit_vectors).ravel(),
                        hashes.n_tables * np.arange(len(rows) + 1),
                    )
                    yield rows.append_column(
                        "sketch", sketches.of(unit_vectors)
                    ).append_column("buckets", buckets)

    entries = (
        vectors.mapInArrow(
            hash_vectors,
            f"{vectors.schema.toDDL()}, sketch binary, buckets array<bigint>",
        )
        .selectExpr(
            *vectors.columns, "sketch", "posexplode(buckets) AS (table, bucket)"
        )
        .withColumn("bucket", xxhash64(within, "table", "bucket"))
    )
    sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("weight")).filter("weight > 1")
    )
    return join_lookup(
        entries,
        sizes.withColumn("parts", ceil(col("weight") / PART_VECTORS)),
        "bucket",
        "node",
    )


def _find_tile_pairs(
    tile: pa.RecordBatch, match: Callable[[slice, slice], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's pairs that satisfy ``match``. The tile must be sorted by ``side``."""
    sides = column(tile, "side")
    left_stop = np.searchsorted(sides, 0, "right")
    right_start = np.searchsorted(sides, 0, "left")
    src, dst = np.nonzero(
        np.triu(match(slice(left_stop), slice(right_start, None)), 1 - right_start)
    )
    return src, dst + right_start


def _find_tile_roots(tile: pa.RecordBatch, sketches: SignSketches) -> np.ndarray:
    """Return, for each row of a tile, the smallest row index reachable through similar sketches."""
    pairs = _find_tile_pairs(
        tile,
        lambda left, right: sketches.are_close(
            tile["sketch"][left], tile["sketch"][right]
        ),
    )
    return find_local_components(*pairs, len(tile))


def _summarise_tile_edges(
    tile: pa.RecordBatch, hashes: StableHashes, threshold: float
) -> pa.RecordBatch | None:
    """Compare a tile's pairs exactly and aggregate matches per node, skipping pairs that collide in earlier tables."""
    unit_vectors = _normalise_vectors(tile["vector"])
    src, dst = _find_tile_pairs(
        tile,
        lambda left, right: unit_vectors[left] @ unit_vectors[right].T >= threshold,
    )
    if len(src) and (table := tile["table"][0].as_py()):
        for buckets in np.ascontiguousarray(hashes.buckets(unit_vectors).T[:table]):
            is_new = buckets[src] != buckets[dst]
            src, dst = src[is_new], dst[is_new]
    if not len(src):
        return None
    copies = column(tile, "copies")
    n_matches = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    nodes, node_idx = np.unique(column(tile, "node"), return_inverse=True)
    roots = nodes[
        find_local_components(node_idx[src], node_idx[dst], len(nodes))[node_idx]
    ]
    return pa.record_batch(
        {"node": tile["node"], "others": n_matches.astype(np.int64), "root": roots}
    ).filter(n_matches > 0)


def _normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension, scaling by the largest magnitude first to avoid over- and underflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.square(values).sum(axis=1, keepdims=True))
