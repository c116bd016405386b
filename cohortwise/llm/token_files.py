"""Token id storage with per-shard Re-Pair grammar compression and random access.

A token directory contains two Parquet tables. ``shards`` has one row per shard: the ids and lengths of its documents
and the four arrays of its :class:`~cohortwise.llm.grammar.Grammar` as little-endian bytes. Each task writes the shards
for one ``doc_id`` range partition (``part``). ``parts`` is written last and stores each partition's start offset in
the global token stream. Both tables use Spark's commit protocol, so task retries do not produce duplicates.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from cohortwise.functions.sql import to_sql_literal
from cohortwise.llm.batches import (
    slice_by_weight,
    build_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from cohortwise.llm.chunks import SLICE_BYTES, Encoder, append_end_id
from cohortwise.llm.documents import sanitise_text
from cohortwise.llm.grammar import Grammar, compress

SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, doc_ids array<bigint>, "
    "doc_lengths array<bigint>, symbol_bytes int, terminals binary, rules binary, lengths binary, sequence binary"
)

# Rows are large, so row groups are kept small and their size is checked after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 20,
) -> None:
    """Tokenize each document in full, append ``end_id`` and write the token ids to the new directory ``path``.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by a hash of the text. Null text is
    treated as empty. Documents never span shards: a shard holds up to ``shard_tokens`` tokens, or one longer document.
    """
    spark = documents.sparkSession
    encoder = Encoder(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, offset = encoder.table(), 0
        encoded = (
            pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": append_end_id(table.encode(batch["text"]), end_id),
                }
            )
            for batch in split_text_batches(batches, SLICE_BYTES)
        )
        for shard in _rebatch_into_shards(encoded, shard_tokens):
            yield _build_shard_row(shard, TaskContext.get().partitionId(), offset)
            offset += len(shard["ids"].flatten())

    sorted_docs = (
        documents.select("doc_id", sanitise_text())
        .withColumn("tie", xxhash64("text"))
        .orderBy("doc_id", "tie")
    )
    sorted_docs.mapInArrow(encode_partition, SHARD_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/shards")
    part_sizes = (
        spark.read.schema(SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("part")
        .agg(expr("sum(n_tokens) size"))
    )
    part_offsets = part_sizes.selectExpr(
        "part", "sum(size) OVER (PARTITION BY 0 ORDER BY part) - size AS part_start"
    )
    part_offsets.write.parquet(f"{path}/parts")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, its global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``doc_ids`` is given, only those documents are decompressed.
    """
    shards = _read_shards(spark, path)
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        range_filter = f"last_doc_id >= {min(requested_ids, default=0)} AND first_doc_id <= {max(requested_ids, default=0)}"
        shards = shards.filter(
            f"{range_filter} AND arrays_overlap(doc_ids, cast({to_sql_literal(requested_ids)} AS array<bigint>))"
        )

    def decompress_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialise_shards(batches):
            offsets = lengths_to_offsets(shard["doc_lengths"])
            if requested_ids is None:
                indices = np.arange(len(shard["doc_ids"]))
                ids = np.split(grammar.expand(0, shard["n_tokens"]), offsets[1:-1])
            else:
                indices = np.flatnonzero(
                    [doc_id in requested_ids for doc_id in shard["doc_ids"]]
                )
                ids = [
                    grammar.expand(offsets[index], offsets[index + 1])
                    for index in indices
                ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()).take(indices),
                    "start": shard["start"] + offsets[indices],
                    "n_tokens": np.diff(offsets)[indices],
                    "ids": pa.array([row.tobytes() for row in ids], pa.binary()),
                }
            )

    return shards.mapInArrow(
        decompress_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the token ids in the range ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping shard.

    The partitions covering the range are looked up first, so the scan skips the files of all other partitions.
    """

    def decompress_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialise_shards(batches):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_tokens"])
            yield pa.record_batch(
                {
                    "start": [shard["start"] + local_start],
                    "ids": [grammar.expand(local_start, local_stop).tobytes()],
                }
            )

    part_bound_exprs = (
        f"coalesce(max(part) FILTER (WHERE part_start <= {position}), 0)"
        for position in (start, stop - 1)
    )
    part_filter = col("part").between(
        *_read_parts(spark, path).selectExpr(*part_bound_exprs).first()
    )
    overlap_filter = expr(f"greatest(start, {start}) < least(start + n_tokens, {stop})")
    overlapping_shards = _read_shards(spark, path).filter(part_filter & overlap_filter)
    return overlapping_shards.mapInArrow(decompress_range, "start bigint, ids binary")


def _rebatch_into_shards(
    encoded: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches of encoded documents into shards."""
    remainder = []
    for batch in encoded:
        batch = pa.concat_batches([*remainder, batch])
        *full_slices, last_slice = slice_by_weight(
            batch["ids"].value_lengths().to_numpy(), shard_tokens
        )
        yield from (batch[shard_slice] for shard_slice in full_slices)
        remainder = [batch[last_slice]]
    yield from remainder


def _build_shard_row(
    shard: pa.RecordBatch, partition_id: int, offset: int
) -> pa.RecordBatch:
    ids = shard["ids"].flatten().to_numpy()
    list_offsets = np.array([0, len(shard)])
    grammar = compress(ids)
    return pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "offset": [offset],
            "n_tokens": [len(ids)],
            "first_doc_id": pa.array([pc.min(shard["doc_id"]).as_py()], pa.int64()),
            "last_doc_id": pa.array([pc.max(shard["doc_id"]).as_py()], pa.int64()),
            "doc_ids": build_list_array(shard["doc_id"], list_offsets),
            "doc_lengths": build_list_array(
                shard["ids"].value_lengths().cast(pa.int64()), list_offsets
            ),
            "symbol_bytes": pa.array([grammar.sequence.itemsize], pa.int32()),
            "terminals": [grammar.terminals.tobytes()],
            "rules": [grammar.rules.tobytes()],
            "lengths": [grammar.lengths.tobytes()],
            "sequence": [grammar.sequence.tobytes()],
        }
    )


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("part int, part_start bigint").parquet(f"{path}/parts")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards and add their global token offset, ``start``. ``parts`` has only one row per write task."""
    parts = _read_parts(spark, path)
    shards = (
        spark.read.schema(SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .join(broadcast(parts), "part")
    )
    return shards.withColumn("start", col("part_start") + col("offset"))


def _deserialise_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    """Yield the stored shards one at a time, each with its grammar."""
    for batch in batches:
        for index in range(len(batch)):
            (shard,) = batch.slice(index, 1).to_pylist()
            symbol_type = f"<u{shard['symbol_bytes']}"
            yield shard, Grammar(
                terminals=np.frombuffer(shard["terminals"], "<u4"),
                rules=np.frombuffer(shard["rules"], symbol_type).reshape(-1, 2),
                lengths=np.frombuffer(shard["lengths"], "<u4"),
                sequence=np.frombuffer(shard["sequence"], symbol_type),
            )
