"""Cached text encoding: tokenize each distinct chunk once, then look up its token ids by position."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from cohortwise.llm.batches import (
    slice_by_weight,
    configure_arrow_batch_size,
    build_list_array,
)
from cohortwise.llm.vocabularies import PieceVocabulary, Vocabulary, WordVocabulary

# Per Python worker: the maximum cache size, and the maximum amount of text encoded at a time.
TABLE_BYTES = 48 << 20
SLICE_BYTES = 8 << 20

# Bytes of text passed to the tokenizer library per call.
_CALL_BYTES = 8 << 10


def segment(vocabulary: Vocabulary, chunks: pa.StringArray) -> pa.ListArray:
    """Tokenize chunks in batches and return the token ids of each."""
    slices = slice_by_weight(pc.binary_length(chunks).to_numpy(), _CALL_BYTES)
    empty = pa.array([], pa.list_(pa.from_numpy_dtype(vocabulary.id_type)))
    return pa.concat_arrays(
        [
            empty,
            *(
                vocabulary.segment(chunks[row_slice].to_pylist())
                for row_slice in slices
            ),
        ]
    )


def append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """Append ``end_id`` to every list of token ids, returning int32 lists."""
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy().astype(np.int32), offsets[1:], end_id)
    return build_list_array(values, offsets + np.arange(len(offsets)))


class ChunkCache:
    """Cache of token ids for previously seen chunks. Its contents affect only encoding speed, never the result."""

    def __init__(self, vocabulary: Vocabulary, known: pa.Table | None = None):
        self.vocabulary = vocabulary
        self.chunks = pa.array([], pa.string())
        self.ids = segment(vocabulary, self.chunks)
        if known:
            self.chunks, self.ids = (
                known["chunk"].combine_chunks(),
                known["ids"].cast(self.ids.type).combine_chunks(),
            )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        ids, chunk_idx, offsets = self._join(texts)
        gathered_ids = ids.take(chunk_idx)
        return pa.ListArray.from_arrays(
            gathered_ids.offsets.take(offsets), gathered_ids.values
        )

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the token count of each text."""
        ids, chunk_idx, offsets = self._join(texts)
        totals = np.append(
            0, np.cumsum(ids.value_lengths().take(chunk_idx).to_numpy(), dtype=np.int64)
        )
        return np.diff(totals[offsets.to_numpy()])

    def _join(self, texts: pa.StringArray) -> tuple[pa.ListArray, pa.Array, pa.Array]:
        """Return token ids per distinct chunk, the dictionary index of each chunk, and each text's chunk offset."""
        text_chunks = self.vocabulary.split(texts.cast(pa.string()))
        dict_encoded = text_chunks.values.dictionary_encode()
        return (
            self._ids_of(dict_encoded.dictionary),
            dict_encoded.indices,
            text_chunks.offsets,
        )

    def _ids_of(self, distinct: pa.StringArray) -> pa.ListArray:
        match_idx = pc.index_in(self.chunks, value_set=distinct)
        cache_idx = np.full(len(distinct), -1)
        cache_idx[match_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            match_idx.is_valid()
        ).to_numpy()
        cache_misses = distinct.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.chunks) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([self.ids, segment(self.vocabulary, cache_misses)])
        if ids.nbytes + self.chunks.nbytes + cache_misses.nbytes <= TABLE_BYTES:
            self.chunks, self.ids = pa.concat_arrays([self.chunks, cache_misses]), ids
        return ids.take(cache_idx)


class Encoder:
    """Broadcasts a tokenizer file and any pre-tokenized chunks, so executors do not need access to the file.

    Files ending in ``.json`` are loaded with the tokenizers library, and all others with SentencePiece.
    """

    def __init__(self, spark: SparkSession, path: str, known: pa.Table | None = None):
        configure_arrow_batch_size(spark)
        self._is_json = path.endswith(".json")
        self._shared = spark.sparkContext.broadcast(
            {"model": Path(path).read_bytes(), "known": known}
        )

    def table(self) -> ChunkCache:
        """Return this Python worker's chunk cache. It is stored on the broadcast value for reuse across tasks."""
        state = self._shared.value
        if "table" not in state:
            vocabulary = (WordVocabulary if self._is_json else PieceVocabulary)(
                state["model"]
            )
            state["table"] = ChunkCache(vocabulary, state.pop("known", None))
        return state["table"]
