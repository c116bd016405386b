"""Tests that token encoding, counting and storage exactly match the tokenizer libraries."""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortwise.llm import chunks, pieces, token_counts
from cohortwise.llm.batches import BATCH_BYTES, configure_arrow_batch_size
from cohortwise.llm.chunks import ChunkCache
from cohortwise.llm.grammar import MIN_PAIR_FREQUENCY, compress
from cohortwise.llm.pieces import decode_pieces, encode_pieces, encode_frequent_words
from cohortwise.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_token_lengths,
    compute_truncation_totals,
)
from cohortwise.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from cohortwise.llm.vocabularies import (
    PIECE_MODEL,
    WORD_MODEL,
    PieceVocabulary,
    WordVocabulary,
    get_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    table,
    with_edge_case_rows,
)

ROWS = with_edge_case_rows(
    [
        *(generate_text(seed, 7 * seed, "de") for seed in range(1, 30)),
        generate_text(0, 30_000),
    ]
)
EDGE_CASE_TEXT = st.text(
    st.sampled_from(" " * 6 + "\n\t\r▁aAb's1.^<>\xa0́Σ漢🙂")
    | st.characters(codec="utf-8")
)


def read(name: str) -> bytes:
    with open(get_tokenizer_path(name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read(PIECE_MODEL))


def test_chunked_encoding_matches_sentencepiece(processor):
    cache = ChunkCache(PieceVocabulary(read(PIECE_MODEL)))
    assert cache.vocabulary.splits_at_spaces

    @given(st.lists(EDGE_CASE_TEXT, min_size=1))
    @settings(deadline=None, max_examples=300)
    def check(texts):
        assert cache.encode(
            pa.array(["skipped", *texts])[1:]
        ).to_pylist() == processor.encode(texts)

    check()
    cache.vocabulary.splits_at_spaces = False
    unsplit_cache = ChunkCache(cache.vocabulary)
    assert unsplit_cache.encode(
        pa.array(EDGE_CASE_TEXTS[1:])
    ).to_pylist() == processor.encode(EDGE_CASE_TEXTS[1:])


@pytest.mark.parametrize(
    ("name", "splits"), [(WORD_MODEL, True), ("byte_bpe_50k.json", False)]
)
def test_texts_are_split_only_for_tokenizers_that_drop_whitespace(name, splits):
    tokenizer = Tokenizer.from_buffer(read(name))
    cache = ChunkCache(WordVocabulary(read(name)))
    assert cache.vocabulary.splits_at_spaces == splits

    @given(st.lists(EDGE_CASE_TEXT, min_size=1))
    @settings(deadline=None, max_examples=300)
    def check(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert cache.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected

    check()


def test_full_cache_respects_size_limit_and_still_encodes(processor, monkeypatch):
    monkeypatch.setattr(chunks, "TABLE_BYTES", 2000)
    cache = ChunkCache(PieceVocabulary(read(PIECE_MODEL)))
    for seed in range(10):
        assert cache.encode(
            pa.array([generate_text(seed, 40)])
        ).to_pylist() == processor.encode([generate_text(seed, 40)])
    assert 0 < cache.chunks.nbytes + cache.ids.nbytes <= 2000


def test_pieces_round_trip_when_only_some_words_are_pre_encoded(
    spark, processor, monkeypatch
):
    monkeypatch.setattr(pieces, "SHARED_WORD_BYTES", 5000)
    documents_df = table(spark, ROWS)
    model_path = get_tokenizer_path(PIECE_MODEL)
    frequent_words = encode_frequent_words(
        documents_df.fillna({"text": ""}), model_path
    ).collect()
    assert (
        " ab" in {row.chunk for row in frequent_words}
        and sum(len(row.chunk.encode()) + 8 for row in frequent_words) <= 5000
    )

    encoded = [
        (doc_id, processor.encode(text or "", add_eos=True)) for doc_id, text in ROWS
    ]
    expected = [
        (doc_id, token_ids, processor.decode(token_ids))
        for doc_id, token_ids in encoded
    ]
    assert sort_rows(
        encode_pieces(documents_df, model_path, with_decoded=True).collect()
    ) == sort_rows(expected)

    encoded_df = table(
        spark,
        [*encoded, (-1, None), (-2, []), (-3, [None, 2])],
        "doc_id bigint, pieces array<int>",
    )
    decoded = decode_pieces(
        encoded_df.selectExpr("doc_id", "pieces AS ids"), model_path
    ).collect()
    assert sort_rows(decoded) == sort_rows(
        [
            *((doc_id, text) for doc_id, _, text in expected),
            (-1, ""),
            (-2, ""),
            (-3, ""),
        ]
    )


def test_histogram_statistics_match_raw_token_lengths(spark, processor, monkeypatch):
    monkeypatch.setattr(token_counts, "BAND_LENGTHS", 64)
    lengths = np.array([len(processor.encode(text or "")) for _, text in ROWS])
    histogram_df = compute_length_histogram(
        compute_token_lengths(table(spark, ROWS), get_tokenizer_path(PIECE_MODEL))
    )
    assert sorted(histogram_df.collect()) == [
        (
            n,
            (lengths == n).sum(),
            (lengths >= n).sum(),
            lengths[lengths >= n].sum(),
            (lengths <= n).mean(),
            np.minimum(lengths, n).sum(),
            len(lengths),
            lengths.sum(),
        )
        for n in np.unique(lengths)
    ]
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    limits = [0, 1, 100, 2048, int(lengths.max()), 10**7]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert sorted(
        compute_length_quantiles(histogram_df, probabilities).collect()
    ) == list(zip(probabilities, quantiles))
    assert sorted(compute_truncation_totals(histogram_df, limits).collect()) == [
        (
            n,
            (lengths > n).sum(),
            np.maximum(lengths - n, 0).sum(),
            np.minimum(lengths, n).sum(),
        )
        for n in limits
    ]


@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 40)),
        min_size=1,
    ),
    st.data(),
)
@settings(deadline=None, max_examples=150)
def test_grammar_expands_any_range_to_original_ids(phrases, data):
    ids = np.concatenate([np.tile(phrase, repeats) for phrase, repeats in phrases])
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    grammar = compress(ids)
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("n_ids", [49_000, 70_000])
def test_compression_handles_large_vocabularies(n_ids):
    ids = np.tile(np.random.default_rng(0).permutation(n_ids), 6)
    grammar = compress(ids)
    assert len(grammar.sequence) < len(ids) and np.array_equal(
        grammar.expand(0, len(ids)), ids
    )


def test_nested_rules_compress_long_run_to_few_symbols():
    grammar = compress(np.full(100_000, 7))
    assert (
        len(grammar.sequence) + len(grammar.rules) < 50
        and grammar.lengths.max() >= 8192
    )


def count_most_frequent_pair(sequence: np.ndarray) -> int:
    """Count the non-overlapping occurrences of the most frequent adjacent pair."""
    runs = [(symbol, len(list(run))) for symbol, run in groupby(sequence.tolist())]
    pair_counts = Counter(pairwise(symbol for symbol, _ in runs))
    for symbol, length in runs:
        pair_counts[symbol, symbol] += length // 2
    return max(pair_counts.values())


@pytest.mark.parametrize("n_ids", [2, 3, 10, 150])
def test_compression_replaces_all_frequent_pairs(n_ids):
    for size in [*range(1, 200, 7), 100_000]:
        ids = np.random.default_rng(size).integers(n_ids, size=size)
        grammar = compress(ids)
        assert count_most_frequent_pair(
            grammar.sequence
        ) < MIN_PAIR_FREQUENCY and np.array_equal(grammar.expand(0, size), ids)


def test_short_repeated_passage_in_large_shard_becomes_one_rule():
    filler_ids = np.random.default_rng(0).integers(200, 20_000, (5, 40_000))
    ids = np.hstack([filler_ids, np.tile(np.arange(200), (5, 1))]).ravel()
    grammar = compress(ids)
    assert grammar.lengths.max() == 200 and np.array_equal(
        grammar.expand(0, len(ids)), ids
    )


def test_symbols_widen_to_uint32_beyond_uint16_range():
    ids = np.tile(np.arange(40_000), 6)
    grammar = compress(ids)
    assert (
        len(grammar.sequence) < 20
        and grammar.sequence.dtype == grammar.rules.dtype == "<u4"
    )
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


def test_token_files_round_trip_in_full_by_document_and_by_range(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_buffer(read(WORD_MODEL))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_token_files(
            table(spark, ROWS),
            output_dir,
            get_tokenizer_path(WORD_MODEL),
            end_id=1,
            shard_tokens=1500,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        1
        < spark.read.parquet(f"{output_dir}/parts").count()
        < spark.read.parquet(f"{output_dir}/shards").count()
    )

    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in ROWS
    ]
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]

    assert sort_rows(
        read_token_files(spark, output_dir, [1, 17, 999]).collect()
    ) == sort_rows(r for r in actual if r.doc_id in (1, 17))
    range_bytes = b"".join(
        row.ids
        for row in sorted(read_token_range(spark, output_dir, 777, 20_001).collect())
    )
    assert range_bytes == b"".join(row.ids for row in actual)[4 * 777 : 4 * 20_001]


def test_token_range_reads_only_overlapping_parts(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(80)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_token_files(
            table(spark, rows),
            output_dir,
            get_tokenizer_path(WORD_MODEL),
            end_id=1,
            shard_tokens=300,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stream = b"".join(
        row.ids
        for row in read_token_files(spark, output_dir).orderBy("start").collect()
    )
    offsets = dict(spark.read.parquet(f"{output_dir}/parts").collect())
    total_tokens = len(stream) // 4
    for start, stop in [
        (-5, 3),
        (offsets[2] - 1, offsets[4] + 1),
        (total_tokens - 1, total_tokens + 9),
        (total_tokens, total_tokens + 9),
        (7, 7),
    ]:
        actual = sorted(read_token_range(spark, output_dir, start, stop).collect())
        assert (
            b"".join(row.ids for row in actual) == stream[4 * max(start, 0) : 4 * stop]
        )

    single_part_df = read_token_range(spark, output_dir, offsets[3], offsets[4])
    assert (
        b"".join(row.ids for row in sorted(single_part_df.collect()))
        == stream[4 * offsets[3] : 4 * offsets[4]]
    )
    scan = single_part_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert (
        "GreaterThanOrEqual(part,3), LessThanOrEqual(part,3)"
        in scan.metadata().apply("PushedFilters")
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    configure_arrow_batch_size(spark)
    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert max(batch_sizes_df.collect()).n < 1.1 * BATCH_BYTES
