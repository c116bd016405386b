"""Size-balanced sharding using longest-processing-time scheduling (Graham, 1969).

Groups are assigned, largest first, to the least-loaded shard. Groups of equal size are interchangeable, so the heap
runs over the size histogram and only determines how many groups of each size a shard receives. A corpus of B bytes
has fewer than sqrt(2B) distinct group sizes. A distributed ranking then maps each group to its position in the schedule.
"""

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from cohortwise.functions.arrays import column
from cohortwise.llm.batches import build_list_array
from cohortwise.llm.skew import join_salted
from cohortwise.operators.ranking import with_row_number
from cohortwise.runtime import stage


def assign_shards(
    documents: DataFrame, n_shards: int = 16, group_by: str = "text"
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Slots are consecutive from 0 within a shard. The size is the text's UTF-8 byte length plus 1; a null text has
    zero bytes. Documents with equal ``group_by`` values share a shard and get adjacent slots, with null treated as
    the empty string. Shard loads differ by at most the size of the largest group. Load ties go to the lower shard
    id, and groups of equal size are ordered by digest.
    """
    doc_sizes = _measure_documents(documents, group_by)
    assigned = join_salted(
        doc_sizes,
        _assign_group_shards(doc_sizes, n_shards),
        "group",
        spread_by="doc_id",
    )
    numbered = with_row_number(
        assigned, "row", ["group", "doc_id", "size", "text_crc32"], by=["shard"]
    )
    return numbered.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "row - 1 AS slot"
    )


def write_shards(
    documents: DataFrame, path: str, n_shards: int = 16, group_by: str = "text"
) -> None:
    """Write each row as a ``document`` struct to the ``shard=N`` partition given by :func:`assign_shards`.

    ``path`` must not exist yet. Every task writes its own files, so no shard has to pass through a single task.
    """
    group_shards = _assign_group_shards(
        _measure_documents(documents, group_by), n_shards
    )
    keyed_docs = documents.select(
        _group_digest(group_by), "doc_id", struct("*").alias("document")
    )
    assigned = join_salted(keyed_docs, group_shards, "group", spread_by="doc_id")
    assigned.select("shard", "document").write.parquet(path, partitionBy="shard")


def allocate_groups(
    sizes: np.ndarray, counts: np.ndarray, n_shards: int
) -> Iterator[list[int]]:
    """Yield per-shard group counts for each size, given descending ``sizes`` and their group ``counts``."""
    heap = [(0, shard) for shard in range(n_shards)]
    for size, count in zip(sizes.tolist(), counts.tolist(), strict=True):
        shard_counts = [0] * n_shards
        if count > 16 * n_shards:
            fill_level = _find_fill_level([load for load, _ in heap], size, count)
            for load, shard in heap:
                shard_counts[shard] = _count_groups_to_level(fill_level, load, size)
            heap = sorted(
                (load + shard_counts[shard] * size, shard) for load, shard in heap
            )
        for _ in range(count - sum(shard_counts)):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            shard_counts[shard] += 1
        yield shard_counts


def _count_groups_to_level(fill_level: int, load: int, size: int) -> int:
    """Count the groups of ``size`` needed to raise a shard's ``load`` to at least ``fill_level``."""
    return max(0, -((load - fill_level) // size))


def _find_fill_level(loads: list[int], size: int, count: int) -> int:
    """Binary search for the highest load all shards can reach with ``count`` groups, to skip per-group heap updates."""
    low, high = min(loads), min(loads) + size * count
    while low < high:
        middle = (low + high + 1) // 2
        if sum(_count_groups_to_level(middle, load, size) for load in loads) <= count:
            low = middle
        else:
            high = middle - 1
    return low


def _group_digest(group_by: str) -> Column:
    return unhex(sha2(coalesce(col(group_by).cast("string"), lit("")), 256)).alias(
        "group"
    )


def _measure_documents(documents: DataFrame, group_by: str) -> DataFrame:
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = (length(text_bytes).cast("bigint") + 1).alias("size")
    return stage(
        documents.select(
            "doc_id",
            _group_digest(group_by),
            size,
            crc32(text_bytes).alias("text_crc32"),
        )
    )


def _assign_group_shards(doc_sizes: DataFrame, n_shards: int) -> DataFrame:
    """Return each ``group`` with its row count as ``weight`` and its assigned ``shard``."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    groups = doc_sizes.groupBy("group").agg(
        F.sum("size").alias("load"), F.count("*").alias("n_rows")
    )
    ranked = with_row_number(groups, "turn", [desc("load"), "group"])
    histogram = (
        ranked.groupBy("load")
        .agg(F.count("*").alias("weight"))
        .toArrow()
        .sort_by([("load", "descending")])
    )
    quotas = allocate_groups(
        column(histogram, "load"), column(histogram, "weight"), n_shards
    )
    rank_bounds = np.fromiter(quotas, (np.int64, (n_shards,)), len(histogram)).cumsum()
    plan = histogram.append_column(
        "last_turns",
        build_list_array(rank_bounds, n_shards * np.arange(len(histogram) + 1)),
    )
    planned = join_salted(
        ranked,
        stage(doc_sizes.sparkSession.createDataFrame(plan)),
        "load",
        spread_by="group",
    )
    shard_expr = "array_size(filter(last_turns, last -> last < turn)) AS shard"
    return stage(planned.selectExpr("group", "n_rows AS weight", shard_expr))
