"""Tests for the built-in queries and the corpus pipeline on Parquet tables."""

from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from cohortwise.llm import queries, queries_sql
from cohortwise.llm.vocabularies import PIECE_MODEL, WORD_MODEL, get_tokenizer_path
from cohortwise.runtime import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    apply_random_edits,
    generate_text,
    table,
)

TABLES = ("documents", "labels", "embeddings", "benchmark")
QUERIES = [
    queries.length_buckets,
    queries.language_id,
    queries.quality_rules,
    queries.line_templates,
    queries.token_counts,
    queries.piece_round_trip,
    queries.embedding_classes,
    queries.token_files,
    queries.balanced_shards,
    queries.jaccard_classes,
    queries.importance_draw,
    queries.source_mix,
    queries.centroid_clusters,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def pieces() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )


def hash_text(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reassemble_token_ids(batches) -> dict[int, list[int]]:
    ids_by_doc = defaultdict(list)
    for sequence in sorted(batches.collect()):
        assert (sequence.token_start, sequence.n_tokens) == (
            len(ids_by_doc[sequence.doc_id]),
            len(sequence.ids),
        )
        ids_by_doc[sequence.doc_id] += sequence.ids
    return ids_by_doc


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.quality_rules, queries_sql.BASE_QUALITY_COUNTS),
        (queries.embedding_classes, queries_sql.EMBEDDING_CLASSES),
        (queries.jaccard_classes, queries_sql.JACCARD_CLASSES),
        (queries.importance_draw, queries_sql.IMPORTANCE_DRAW),
        (queries.source_mix, queries_sql.MIX_TARGETS),
        (queries.centroid_clusters, queries_sql.CENTROID_CLUSTERS),
    ],
    ids=["quality", "embeddings", "jaccard", "importance", "mix", "centroids"],
)
def test_queries_match_reference_sql(spark, data_dir, query, definition):
    input_dir = data_dir / "sf0.001"
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(str(input_dir / f"{name}.parquet")).create_view(name)
    expected = connection.sql(definition)
    assert sort_rows(
        query(spark, str(input_dir)).select(expected.columns).collect()
    ) == sort_rows(expected.fetchall())


def test_language_id_predicts_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    input_dir = data_dir / "sf0.001"
    predictions = (
        queries.language_id(spark, str(input_dir))
        .toPandas()
        .merge(pd.read_parquet(input_dir / "documents.parquet"))
    )
    assert (
        0.15 < predictions.held_out.mean() < 0.35
        and (predictions.lang == predictions.lang_pred)[predictions.held_out].mean()
        >= 0.95
    )

    relabelled = predictions[["doc_id", "text"]].assign(
        lang=predictions.lang.mask(predictions.held_out, "xx")
    )
    relabelled.to_parquet(tmp_path / "documents.parquet")
    relabelled_predictions = predictions[["doc_id"]].merge(
        queries.language_id(spark, str(tmp_path)).toPandas()
    )
    pd.testing.assert_frame_equal(
        relabelled_predictions, predictions[relabelled_predictions.columns]
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(spark, data_dir, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, tmp_path, pieces
):
    """The synthetic low-quality texts, duplicates and boilerplate each exercise one pipeline stage."""
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(149)} | {
        149: generate_text(149, 30_000)
    }
    uppercase = {
        doc_id: generate_text(doc_id, 80).upper() for doc_id in range(200, 230)
    }
    duplicates = {300: clean[1]} | {
        doc_id: apply_random_edits(clean[0], doc_id, 1) for doc_id in range(301, 310)
    }
    with_footer = {
        doc_id: clean[doc_id] + f"\nPage {doc_id} of the archive"
        for doc_id in range(10, 30)
    }
    edge_cases = {400: "12 34 " * 50, 401: None, 402: "short"}
    passage = generate_text(500, 60, line_words=60)
    with_shared_passage = {
        40: f"{clean[40]}\n{passage}",
        500: passage,
        501: f"{passage}\n{generate_text(501, 40)}",
    }
    texts = [
        *(
            clean
            | uppercase
            | duplicates
            | with_footer
            | edge_cases
            | with_shared_passage
        ).items(),
        (2, clean[2]),
    ]
    rows = [(doc_id, text, "en", text and len(text)) for doc_id, text in texts]
    docs = table(spark, rows, "doc_id bigint, text string, lang string, n_chars bigint")
    labels = {
        "doc_id": [*clean, *uppercase],
        "quality": [1] * len(clean) + [0] * len(uppercase),
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    input_dtypes, row_counts = docs.dtypes, []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(run_stage(spark, docs, str(tmp_path)))
        row_counts.append(docs.count())
    assert docs.dtypes == input_dtypes and row_counts == [194, 163, 161, 150]
    assert sorted(docs.select("doc_id", "text", "n_chars").collect()) == [
        (*row, len(row[1])) for row in clean.items()
    ]
    batches = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert reassemble_token_ids(batches) == {
        doc_id: [*pieces.encode(text), pieces.eos_id()]
        for doc_id, text in clean.items()
    }


def test_pipeline_writes_stage_outputs_to_given_directory(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", lambda _, docs, __: docs.where("doc_id % 2 = 0"))],
    )
    result = corpus_pipeline.run(spark, str(data_dir / "sf0.001"), str(tmp_path))
    assert result.count() == len(pd.read_parquet(tmp_path / "even.parquet")) > 0


def test_token_queries_match_tokenizer_libraries(spark, tmp_path, pieces):
    texts = [
        generate_text(0, 3000),
        *EDGE_CASE_TEXTS,
        generate_text(1, 40, "de"),
        generate_text(1, 40, "de"),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    input_dir, texts = str(tmp_path), [text or "" for text in texts]

    encoded = {
        doc_id: [*pieces.encode(text), pieces.eos_id()]
        for doc_id, text in enumerate(texts)
    }
    assert reassemble_token_ids(queries.length_buckets(spark, input_dir)) == encoded
    length_counts = Counter(len(ids) - 1 for ids in encoded.values())
    assert (
        dict(
            queries.token_counts(spark, input_dir)
            .select("n_tokens", "n_docs")
            .collect()
        )
        == length_counts
    )
    assert sorted(queries.piece_round_trip(spark, input_dir).collect()) == [
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(pieces.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]

    word_tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(WORD_MODEL))
    token_arrays = [
        np.array([*word_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for text in texts
    ]
    assert sorted(queries.token_files(spark, input_dir).collect()) == [
        (doc_id, sum(map(len, token_arrays[:doc_id])), len(ids), crc32(ids))
        for doc_id, ids in enumerate(token_arrays)
    ]
    assert sorted(
        queries.balanced_shards(spark, input_dir)
        .select("doc_id", "size", "text_crc32")
        .collect()
    ) == [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in enumerate(texts)
    ]
