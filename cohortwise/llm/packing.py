"""Build training batches from length buckets whose boundaries minimise padding."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from cohortwise.functions.arrays import concat_ranges
from cohortwise.functions.sql import random_key
from cohortwise.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    get_text_buffers,
    split_text_batches,
)
from cohortwise.llm.chunks import SLICE_BYTES, Encoder, append_end_id
from cohortwise.llm.documents import repartition_if_small, sanitise_text
from cohortwise.operators.ranking import with_row_number
from cohortwise.runtime import create_local_dataframe, stage


@dataclass(frozen=True)
class PackingConfig:
    """Settings that the packing functions accept as keyword arguments."""

    max_length: int = 4096
    n_buckets: int = 16
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.max_length <= self.token_budget or self.n_buckets < 1:
            raise ValueError(
                "Packing needs a bucket and a token budget that holds the longest sequence"
            )


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int = 2, **settings: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and batch as in :func:`pack_by_length`. Null text is treated as empty.

    Each sequence also includes its unpadded ``ids``. Concatenating them in ``token_start`` order gives the document's
    encoding. Texts are encoded once; only the lengths are sorted, and the ids are then joined to the batch assignments.
    """
    config = PackingConfig(**settings)
    sequences = stage(
        _encode_sequences(documents, tokenizer_path, end_id, config.max_length)
    )
    assignments = _assign_to_batches(sequences.drop("packed"), config)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            data = get_text_buffers(batch["packed"])[0]
            offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
            ids = data.view(f"<u{len(data) // offsets[-1]}").astype(np.int32)
            yield batch.drop_columns("packed").append_column(
                "ids", build_list_array(ids, offsets)
            )

    joined_df = (
        assignments.hint("shuffle_hash")
        .join(sequences.select("sequence", "packed"), "sequence")
        .drop("sequence")
    )
    return joined_df.mapInArrow(
        unpack, f"{joined_df.drop('packed').schema.toDDL()}, ids array<int>"
    )


def pack_by_length(lengths: DataFrame, **settings: int) -> DataFrame:
    """Assign documents, given as ``doc_id`` and ``n_tokens``, to batches of sequences with the same padded length.

    Documents longer than ``max_length`` are split into several sequences rather than truncated. A null or zero
    length produces one empty sequence. Returns one row per sequence: ``doc_id``, its ``token_start`` in the
    document, ``n_tokens``, ``bucket``, the bucket's ``padded_length``, ``batch_id`` and ``slot`` in the batch.

    There are at most ``n_buckets`` buckets. A batch holds as many sequences from one bucket as fit in ``token_budget``,
    including padding; only a bucket's last batch can be partial. Sequences are shuffled using ``seed``, independently
    of partitioning and row order. Only the length histogram (at most ``max_length`` + 1 rows) is collected.
    """
    config = PackingConfig(**settings)
    sequences = stage(
        lengths.selectExpr("doc_id", "bigint(greatest(n_tokens, 0)) AS total")
        .selectExpr(
            "*",
            f"explode(sequence(0L, greatest(total - 1, 0), {config.max_length}L)) AS token_start",
        )
        .selectExpr(
            "doc_id",
            "token_start",
            f"least(total - token_start, {config.max_length}) AS n_tokens",
        )
    )
    return _assign_to_batches(sequences, config)


def find_optimal_buckets(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[slice]:
    """Split ascending lengths into at most ``n_buckets`` slices, minimising the cost of padding each to its maximum.

    Uses dynamic programming: ``cost[k, j]`` is the minimum padded size of the first j lengths in up to k buckets.
    Ties resolve to the lower boundary.
    """
    cumulative_counts = lengths_to_offsets(counts)
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[:, 0] = 0
    last_start = np.zeros_like(cost)
    for stop, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :stop] + length * (
            cumulative_counts[stop] - cumulative_counts[:stop]
        )
        cost[1:, stop], last_start[1:, stop] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    buckets, stop = [], len(lengths)
    while stop:
        buckets.append(slice(int(last_start[n_buckets - len(buckets), stop]), stop))
        stop = buckets[-1].start
    return buckets[::-1]


def _encode_sequences(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize documents into sequences of at most ``max_length`` tokens, each with a unique ``sequence`` id.

    Token ids are stored in the binary column ``packed``, which is much faster to store and shuffle than an array.
    """
    encoder = Encoder(documents.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = encoder.table()
        id_type = np.promote_types(
            table.vocabulary.id_type, np.min_scalar_type(end_id)
        ).newbyteorder("<")
        for batch in split_text_batches(batches, SLICE_BYTES):
            ids = append_end_id(table.encode(batch["text"]), end_id)
            sequence_counts = -(-ids.value_lengths().to_numpy() // max_length)
            doc_indices = np.repeat(np.arange(len(batch)), sequence_counts)
            starts = max_length * concat_ranges(0, sequence_counts)
            offsets = np.append(
                ids.offsets.to_numpy()[doc_indices] + starts, len(ids.values)
            )
            buffers = (offsets * id_type.itemsize).astype(
                np.int32
            ), ids.values.to_numpy().astype(id_type)
            packed = pa.Array.from_buffers(
                pa.binary(), len(doc_indices), [None, *map(pa.py_buffer, buffers)]
            )
            metadata = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "token_start": starts,
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(metadata | {"packed": packed})

    texts = repartition_if_small(documents).select("doc_id", sanitise_text())
    sequences = texts.mapInArrow(
        encode, "doc_id bigint, token_start bigint, n_tokens bigint, packed binary"
    )
    return sequences.withColumn("sequence", monotonically_increasing_id())


def _assign_to_batches(sequences: DataFrame, config: PackingConfig) -> DataFrame:
    histogram = sorted(sequences.groupBy("n_tokens").count().collect())
    schema = "n_tokens bigint, bucket int, padded_length bigint, capacity bigint, first_row bigint, first_batch bigint"
    buckets = create_local_dataframe(
        sequences.sparkSession, _build_bucket_rows(histogram, config), schema
    )
    sort_keys = [
        "bucket",
        expr(random_key(config.seed, "doc_id", "token_start")),
        *sequences.columns,
    ]
    return with_row_number(
        sequences.join(broadcast(buckets), "n_tokens"), "row", sort_keys
    ).selectExpr(
        *sequences.columns,
        "bucket",
        "padded_length",
        "first_batch + (row - first_row) DIV capacity AS batch_id",
        "int((row - first_row) % capacity) AS slot",
    )


def _build_bucket_rows(
    histogram: Sequence[tuple[int, int]], config: PackingConfig
) -> list[tuple]:
    """Build one lookup row per length with its bucket, padded length, batch size, and first row and batch numbers."""
    lengths, counts = np.array(histogram, dtype=np.int64).reshape(-1, 2).T
    rows, first_row, first_batch = [], 1, 0
    for bucket, bucket_slice in enumerate(
        find_optimal_buckets(lengths, counts, config.n_buckets)
    ):
        padded_length, n_sequences = int(lengths[bucket_slice][-1]), int(
            counts[bucket_slice].sum()
        )
        capacity = config.token_budget // max(padded_length, 1)
        rows += [
            (length, bucket, padded_length, capacity, first_row, first_batch)
            for length in lengths[bucket_slice].tolist()
        ]
        first_row += n_sequences
        first_batch += -(-n_sequences // capacity)
    return rows
