"""Tests that corpus operators return the same results when tasks fail after producing output and are retried."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from cohortwise.llm import queries
from tests.llm.corpus import sort_rows, apply_random_edits, generate_text


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    """Write synthetic texts and embeddings in groups of three near-duplicates and return their directory."""
    output_dir = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(0)
    texts = [
        apply_random_edits(generate_text(seed // 3, 150), seed, seed % 3)
        for seed in range(60)
    ]
    vectors = rng.standard_normal((20, 16)).repeat(
        3, axis=0
    ) + 0.05 * rng.standard_normal((60, 16))
    pq.write_table(
        pa.table({"doc_id": range(60), "text": texts}), output_dir / "documents.parquet"
    )
    embeddings = pa.table(
        {"vec_id": range(60), "embedding": vectors.tolist(), "label": [0] * 60}
    )
    pq.write_table(embeddings, output_dir / "embeddings.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.piece_round_trip,
        queries.token_files,
        queries.embedding_classes,
        queries.jaccard_classes,
    ],
)
def test_task_retries_do_not_duplicate_output(spark, corpus_dir, monkeypatch, query):
    original_map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_and_fail_once(batches):
            yield from func(batches)
            if (
                TaskContext.get().partitionId() == 0
                and TaskContext.get().attemptNumber() == 0
            ):
                raise OSError("lost on the first attempt")

        return original_map_in_arrow(df, run_and_fail_once, schema)

    expected = sort_rows(query(spark, corpus_dir).collect())
    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
    assert (
        len(expected) == 60
        and sort_rows(query(spark, corpus_dir).collect()) == expected
    )
