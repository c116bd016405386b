"""Sample documents that resemble a target corpus by importance resampling on hashed n-grams (Xie et al., 2023).

The source and target corpora are each reduced to feature counts per hash bucket. A document's weight is the mean log
ratio of its features' smoothed target and source frequencies. Adding Gumbel noise and taking the top scores gives a
sample without replacement. Weights and scores are fixed-point integers (thousandths) and the noise is derived from a
hash of the document id, so the sample does not depend on partitioning.

The texts are scanned twice, to count features and to compute weights, and are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    monotonically_increasing_id,
)

from cohortwise.functions.arrays import column
from cohortwise.llm.batches import (
    configure_arrow_batch_size,
    lengths_to_offsets,
    get_text_buffers,
    split_text_batches,
)
from cohortwise.llm.checksums import crc32
from cohortwise.llm.documents import (
    document_key,
    repartition_if_small,
    with_document_key,
    sanitise_text,
)
from cohortwise.llm.skew import prepare_join_side
from cohortwise.operators.ranking import with_row_number
from cohortwise.runtime import collect_bounded, stage

MAX_BUCKETS = 1 << 22

# Logarithms are multiplied by this factor and stored as integers.
_FIXED_POINT_SCALE = 1000

_SLICE_BYTES = 2 << 20

# Byte lookup table: lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps separators to 0.
_CASE_FOLD_TABLE = np.array(
    [
        bytes([b]).lower()[0] if b > 0x7F or bytes([b]).isalnum() else 0
        for b in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class HashedFeatures:
    """Space-joined n-grams of 1 to ``longest_run`` words, bucketed by CRC-32 modulo ``n_buckets``.

    Words are sequences of digits, letters and non-ASCII characters, with A to Z lowercased. Every occurrence counts.
    """

    longest_run: int = 1
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.longest_run < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need a word, and from 1 to {MAX_BUCKETS:,} buckets"
            )

    def counts(self, df: DataFrame) -> np.ndarray:
        """Count features per bucket over the full ``text`` of every row."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.n_buckets, np.int64)
            for batch in split_text_batches(batches, _SLICE_BYTES):
                for buckets, _ in self.buckets(batch["text"]):
                    np.add.at(totals, buckets, 1)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
            )

        configure_arrow_batch_size(df.sparkSession)
        partial_counts = repartition_if_small(df.select(sanitise_text())).mapInArrow(
            count_partition, "bucket bigint, n bigint"
        )
        sums = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(self.n_buckets, np.int64)
        counts[column(sums, "bucket")] = column(sums, "n")
        return counts

    def buckets(self, texts: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened bucket ids and per-text offsets for each n-gram length, starting with unigrams."""
        words, offsets = _split_words(texts)
        ngrams, n_words = words, np.diff(offsets)
        for shift in range(self.longest_run):
            features = words
            if shift:
                ngrams = pc.binary_join_element_wise(ngrams[:-1], words[shift:], b" ")
                features = ngrams.filter(
                    np.arange(shift, len(words))
                    < np.repeat(offsets[1:], n_words)[:-shift]
                )
            encoded = features.dictionary_encode()
            buckets = crc32(*get_text_buffers(encoded.dictionary)) % self.n_buckets
            yield buckets.take(encoded.indices.to_numpy()), lengths_to_offsets(
                np.maximum(n_words - shift, 0)
            )


def compute_bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to source frequency, add-one smoothed and rounded down."""
    source, target = source + 1.0, target + 1.0
    return np.floor(
        _FIXED_POINT_SCALE * np.log(target * source.sum() / (source * target.sum()))
    ).astype(np.int64)


def compute_importance_weights(
    documents: DataFrame, target: DataFrame, features: HashedFeatures = HashedFeatures()
) -> DataFrame:
    """Return each document's ``key``, ``n_words``, ``n_features`` and ``weight`` (mean log ratio, rounded down).

    Null texts and texts with no words get weight 0. A ``target`` with no words is treated as uniform over the buckets.
    """
    log_ratios = compute_bucket_log_ratios(
        features.counts(documents), features.counts(target)
    )
    log_ratios_bc = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            counts, log_ratio_sum = [], 0
            for buckets, offsets in features.buckets(batch["text"]):
                counts.append(np.diff(offsets))
                log_ratio_sum += np.diff(
                    lengths_to_offsets(log_ratios_bc.value.take(buckets))[offsets]
                )
            stats = {
                "n_words": counts[0],
                "n_features": sum(counts),
                "weight": log_ratio_sum // np.maximum(sum(counts), 1),
            }
            yield pa.record_batch({"key": batch["key"], **stats})

    texts = repartition_if_small(documents).select(document_key(), sanitise_text())
    schema = f"{texts.select('key').schema.toDDL()}, n_words bigint, n_features bigint, weight bigint"
    return texts.mapInArrow(compute_weights, schema)


def sample_by_weight(
    weights: DataFrame, share: float = 0.1, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add a Gumbel-perturbed ``score`` and a ``rank`` to the output of :func:`compute_importance_weights`.

    Among rows with at least ``min_words`` words, the top ``share`` by score is sampled, rounding the count down.
    ``rank`` is 1-based for sampled rows and null otherwise. Ties go to the smaller id. Null ids all get the same
    noise and sort last in ties; duplicate rows are ranked individually.

    Scores have a bounded range, so the cutoff comes from a histogram and only rows at or above it are sorted.
    """
    if not 0 <= share <= 1:
        raise ValueError("The share to draw must be from 0 to 1")
    uniform_expr = f"(bigint(conv(left(sha2(concat_ws(':', '{seed}', key.doc_id), 256), 8), 16, 10)) + 0.5D) / {2**32}D"
    scored = stage(
        weights.selectExpr(
            "*",
            f"weight + floor(-{_FIXED_POINT_SCALE} * ln(-ln({uniform_expr}))) AS score",
        )
    )
    is_eligible = col("n_words") >= min_words
    histogram = collect_bounded(
        scored.filter(is_eligible).groupBy("score").count(), "scores"
    )
    histogram = histogram.sort_by([("score", "descending")])
    cum_counts = lengths_to_offsets(column(histogram, "count"))
    if not (sample_size := int(Fraction(str(share)) * int(cum_counts[-1]))):
        return scored.selectExpr("*", "bigint(NULL) AS rank")

    is_candidate = is_eligible & (
        col("score")
        >= histogram["score"][int(np.searchsorted(cum_counts[1:], sample_size))].as_py()
    )
    candidates = scored.filter(is_candidate).withColumn(
        "row", monotonically_increasing_id()
    )
    order = [desc("score"), asc_nulls_last("key.doc_id"), "key", "row"]
    ranked = with_row_number(candidates, "rank", order).withColumn(
        "rank", expr(f"if(rank <= {sample_size}, rank, NULL)")
    )
    return ranked.drop("row").unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    features: HashedFeatures = HashedFeatures(),
    **sample_kwargs: float,
) -> DataFrame:
    """Return the original rows that :func:`sample_by_weight` selects for their similarity to ``target``."""
    sampled = sample_by_weight(
        compute_importance_weights(documents, target, features), **sample_kwargs
    ).filter("rank IS NOT NULL")
    rows = (
        with_document_key(documents)
        .join(prepare_join_side(sampled.groupBy("key").count()), "key")
        .dropDuplicates(["key"])
    )
    return rows.withColumn("draw", expr("explode(sequence(1L, count))")).select(
        "document.*"
    )


def _split_words(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Tokenise the texts into a flat array of words and return it with each text's offset into it."""
    data, offsets = get_text_buffers(texts.cast(pa.string()))
    folded = _CASE_FOLD_TABLE.take(data)
    is_word_byte = folded != 0
    after_boundary = np.append(True, ~is_word_byte)
    after_boundary[offsets] = True
    is_word_start = is_word_byte & after_boundary[:-1]
    word_bytes = folded[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    ).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)],
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)
