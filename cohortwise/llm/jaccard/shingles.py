"""Sets of hashed word shingles, globally ordered by ascending corpus frequency."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from cohortwise.llm.batches import (
    configure_arrow_batch_size,
    build_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from cohortwise.llm.documents import document_key, repartition_if_small, sanitise_text
from cohortwise.llm.jaccard.bitmaps import bitmap
from cohortwise.llm.skew import prepare_join_side

# Prefixes are long enough that similar sets share this many prefix shingles; a smaller overlap is coincidental.
PREFIX_OVERLAP = 4

# Number of hash buckets for counting shingles, and of slices in which they are aggregated. Shingle order does
# not affect the matches; the counts only keep frequent shingles out of the prefixes.
FREQUENCY_CELLS = 1 << 22
_FREQUENCY_SLICES = 1 << 9

# Sets are candidates for the same family if this many of their smallest hashes match.
_N_MINHASHES = 3

_SLICE_BYTES = 4 << 20

# An odd multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets:
    """The shingle sets of a corpus, computed on demand rather than stored because they are larger than the texts."""

    def __init__(self, documents: DataFrame, n_words: int, threshold: float):
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1"
            )
        configure_arrow_batch_size(documents.sparkSession)
        self.n_words = n_words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self._texts = repartition_if_small(documents).select(
            document_key(), sanitise_text()
        )
        self._frequencies = documents.sparkSession.sparkContext.broadcast(
            _frequencies(self._texts, n_words)
        )

    def profiles(self) -> DataFrame:
        """Return the ``fingerprint``, ``size``, ``bitmap`` and ``prefix`` (rarest shingles) of each document's set.

        Near-duplicates usually share ``kin``, a MinHash that ignores the rare shingles introduced by edits, and
        the one with the fewest edits has the highest ``centrality``. Empty sets are fingerprinted by document key.
        """
        n_words = self.n_words
        threshold = self.threshold
        frequencies_bc = self._frequencies

        def compute_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, _SLICE_BYTES):
                sets = compute_shingle_sets(batch["text"], n_words)
                minhashes, centralities, prefixes = zip(
                    *(
                        _compute_set_profile(hashes, frequencies_bc.value, threshold)
                        for hashes in sets
                    )
                )
                contents = (
                    hashes if len(hashes) else repr(key.as_py())
                    for hashes, key in zip(sets, batch["key"])
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"],
                        "fingerprint": list(map(xxhash.xxh3_128_digest, contents)),
                        "size": pa.array(map(len, sets), pa.int32()),
                        "kin": np.array(minhashes, np.uint64).view(np.int64),
                        "centrality": pa.array(centralities, pa.float64()),
                        "prefix": _sets_to_list_array(prefixes),
                        "bitmap": _sets_to_list_array(list(map(bitmap, sets))),
                    }
                )

        schema = "fingerprint binary, size int, kin bigint, centrality double, prefix array<bigint>, bitmap array<bigint>"
        return self._texts.mapInArrow(
            compute_profiles,
            f"key {self._texts.schema['key'].dataType.simpleString()}, {schema}",
        )

    def of(self, nodes: DataFrame) -> DataFrame:
        """Replace the document ``key`` of each ``node`` in ``nodes`` with its ``shingles``, rarest first."""
        n_words = self.n_words
        frequencies_bc = self._frequencies

        def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, _SLICE_BYTES):
                sets = [
                    _sort_by_frequency(hashes, frequencies_bc.value)[0]
                    for hashes in compute_shingle_sets(batch["text"], n_words)
                ]
                yield batch.drop_columns("text").append_column(
                    "shingles", _sets_to_list_array(sets)
                )

        texts = self._texts.join(prepare_join_side(nodes), "key").drop("key").distinct()
        return texts.mapInArrow(
            add_shingles,
            f"{texts.drop('text').schema.toNullable().toDDL()}, shingles array<bigint>",
        )


def compute_shingle_sets(texts: pa.StringArray, n_words: int) -> list[np.ndarray]:
    """Return the sorted distinct hashes of each text's shingles."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    word_hashes = vocab_hashes.take(encoded.indices.to_numpy()[is_word])
    # ngram_hashes[n - 1][i] is the hash of the n-gram starting at word i.
    ngram_hashes = [word_hashes]
    for shift in range(1, n_words):
        mixed = ngram_hashes[-1][:-1] * _HASH_MULTIPLIER
        ngram_hashes.append((mixed ^ mixed >> 32) + word_hashes[shift:])
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
    sets = []
    for start, stop in zip(offsets, offsets[1:]):
        width = min(n_words, max(stop - start, 1))
        hashes = np.sort(
            ngram_hashes[width - 1][start : stop - width + 1].view(np.int64)
        )
        sets.append(np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
    return sets


def _frequencies(texts: DataFrame, n_words: int) -> np.ndarray:
    """Count the corpus's shingles per hash bucket, subtracting the noise floor caused by rare shingles."""
    n_buckets = FREQUENCY_CELLS
    buckets_per_slice = n_buckets // _FREQUENCY_SLICES

    def unpack_counts(counts: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(
            counts.as_buffer(), f"u{counts.as_buffer().size // buckets_per_slice}"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.uint32)
        for batch in split_text_batches(batches, _SLICE_BYTES):
            np.add.at(
                counts,
                np.concatenate(compute_shingle_sets(batch["text"], n_words))
                & n_buckets - 1,
                np.uint32(1),
            )
        parts = enumerate(np.split(counts, _FREQUENCY_SLICES))
        yield _pack_frequency_slices(
            {slice_id: part for slice_id, part in parts if part.any()}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[slice_id] = totals.get(slice_id, np.int64(0)) + unpack_counts(
                    counts
                )
        yield _pack_frequency_slices(
            {slice_id: total.clip(max=2**32 - 1) for slice_id, total in totals.items()}
        )

    schema = "slice int, counts binary"
    slices = (
        texts.select("text")
        .mapInArrow(count_partition, schema)
        .repartition("slice")
        .mapInArrow(merge_counts, schema)
        .toArrow()
    )
    frequencies = np.zeros((_FREQUENCY_SLICES, buckets_per_slice), np.uint32)
    for slice_id, counts in zip(slices["slice"].to_pylist(), slices["counts"]):
        frequencies[slice_id] = unpack_counts(counts)
    frequencies -= frequencies.min()
    return frequencies.ravel()


def _pack_frequency_slices(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Pack each slice into the narrowest integer type that holds its counts; per-task counts usually fit in a byte."""
    counts = pa.array(
        [
            part.astype(np.min_scalar_type(part.max())).tobytes()
            for part in slices.values()
        ],
        pa.binary(),
    )
    return pa.record_batch(
        {"slice": pa.array(list(slices), pa.int32()), "counts": counts}
    )


def _sort_by_frequency(
    hashes: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reorder sorted hashes by ascending frequency and return them with their frequencies."""
    counts = frequencies.take(hashes & len(frequencies) - 1)
    order = np.sort(counts.astype(np.int64) << 31 | np.arange(len(hashes))) & 2**31 - 1
    return hashes.take(order), counts.take(order)


def _compute_set_profile(
    hashes: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> tuple[int, float, np.ndarray]:
    """Return a set's MinHash (``kin``), centrality and prefix."""
    if not len(hashes):
        return 0, 0.0, hashes
    ordered, counts = _sort_by_frequency(hashes, frequencies)
    frequent = np.sort(ordered[counts.searchsorted(counts[len(counts) // 2] // 2) :])
    prefix = ordered[
        : len(hashes) - math.ceil(threshold * len(hashes)) + PREFIX_OVERLAP
    ]
    return (
        xxhash.xxh3_64_intdigest(frequent[:_N_MINHASHES]),
        float(np.log1p(counts[: len(prefix)]).mean()),
        prefix,
    )


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return build_list_array(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
    )
