"""SentencePiece encoding and decoding using a lookup table of the corpus's distinct marker-prefixed words.

Pieces never cross a word-start marker, so a text's ids are the concatenation of its words' ids.
Spark counts word frequencies across the corpus and tokenizes each repeated word once. The most frequent words
are broadcast as a size-limited lookup table, which tasks join to their texts by position.
Rarer words fall back to a worker-local table, so neither texts nor positions are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cohortwise.llm.batches import split_text_batches
from cohortwise.llm.chunks import SLICE_BYTES, Encoder, segment, append_end_id
from cohortwise.llm.documents import repartition_if_small, sanitise_text
from cohortwise.llm.vocabularies import PieceVocabulary
from cohortwise.runtime import stage

# Size limit for the words in the broadcast table, including 8 bytes of offsets per word. A word has at most
# one id per byte, so this bounds the ids as well.
SHARED_WORD_BYTES = 16 << 20


def encode_pieces(
    documents: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per document: the exact SentencePiece ids for the full text, then the EOS id.

    Null text is treated as empty and produces only the EOS id. ``with_decoded`` also decodes the ids into a
    ``decoded`` column in the same pass.
    """
    texts = repartition_if_small(documents).select("doc_id", sanitise_text())
    encoder = Encoder(
        documents.sparkSession,
        model_path,
        encode_frequent_words(texts, model_path).toArrow(),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = encoder.table()
        for batch in split_text_batches(batches, SLICE_BYTES):
            ids = append_end_id(
                table.encode(batch["text"]), table.vocabulary.processor.eos_id()
            )
            decoded = (
                {"decoded": _decode_ids(table.vocabulary, ids)} if with_decoded else {}
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)

    return texts.mapInArrow(
        encode,
        "doc_id bigint, ids array<int>" + (", decoded string" if with_decoded else ""),
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``text``. Null arrays decode to empty strings; null ids are skipped."""
    encoder = Encoder(encoded_df.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder.table().vocabulary
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _decode_ids(vocabulary, batch["ids"]),
                }
            )

    cleaned_df = encoded_df.selectExpr(
        "doc_id", "coalesce(array_compact(ids), array()) AS ids"
    )
    return cleaned_df.mapInArrow(decode, "doc_id bigint, text string")


def encode_frequent_words(texts: DataFrame, model_path: str) -> DataFrame:
    """Return ``chunk`` and ``ids`` for the most frequent repeated words that fit in ``SHARED_WORD_BYTES``."""
    encoder = Encoder(texts.sparkSession, model_path)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder.table().vocabulary
        for batch in split_text_batches(batches, SLICE_BYTES):
            counts = vocabulary.split(
                batch["text"].cast(pa.string())
            ).values.value_counts()
            yield pa.record_batch(counts.flatten(), ["chunk", "uses"])

    def segment_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder.table().vocabulary
        for batch in batches:
            yield batch.append_column(
                "ids", segment(vocabulary, batch["chunk"]).cast(pa.list_(pa.int32()))
            )

    counts_by_word = (
        texts.select("text")
        .mapInArrow(count_words, "chunk string, uses bigint")
        .groupBy("chunk")
    )
    repeated_words = stage(
        counts_by_word.agg(expr("int(2 * log2(sum(uses))) AS band")).filter("band > 0")
    )
    frequency_bands = (
        repeated_words.groupBy("band")
        .agg(expr("sum(octet_length(chunk) + 8) AS size"))
        .collect()
    )
    frequency_bands.sort(reverse=True)
    n_selected_bands = np.searchsorted(
        np.cumsum([row.size for row in frequency_bands]), SHARED_WORD_BYTES, "right"
    )
    frequent_words = repeated_words.filter(
        col("band").isin([row.band for row in frequency_bands[:n_selected_bands]])
    ).select("chunk")
    return frequent_words.mapInArrow(segment_words, "chunk string, ids array<int>")


def _decode_ids(vocabulary: PieceVocabulary, ids: pa.ListArray) -> pa.StringArray:
    id_lists = (row.values.to_numpy().tolist() for row in ids)
    return pa.array(
        [vocabulary.processor.decode(row) if row else "" for row in id_lists],
        pa.string(),
    )
