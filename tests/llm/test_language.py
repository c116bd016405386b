"""Test the byte-level network's numerical correctness and its accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from cohortwise.llm.network import ByteNetwork
from tests.llm.corpus import SYLLABLES, generate_text, table, with_edge_case_rows

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    *(
        (generate_text(seed, 60, language), language)
        for language in SYLLABLES
        for seed in range(40)
    ),
    (None, "en"),
    ("1234", "digits"),
    (generate_text(0, 60), None),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(
        table(spark, TRAINING_ROWS, LABELLED_SCHEMA), sample_size=90, steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = ByteNetwork.random((1, 3), 4, 3, rng)
    *filters, bias, weights, intercept = (
        param.astype(float) for param in initial_network.parameters
    )
    network = ByteNetwork(tuple(filters), bias, weights, intercept)
    windows = rng.integers(0, 20, (6, 12))
    labels = rng.integers(0, 3, 6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for param, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        perturbation = 1e-7 * rng.standard_normal(param.shape)
        previous_loss = compute_loss()
        param += perturbation
        assert compute_loss() - previous_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_identifies_language_of_held_out_texts(spark, model):
    labels = [language for language in SYLLABLES for _ in range(50)]
    rows = [
        (doc_id, generate_text(1000 + doc_id, 5 + doc_id % 50, language))
        for doc_id, language in enumerate(labels)
    ]
    predictions = identify_languages(table(spark, rows), model).collect()
    assert model.languages == ("de", "en", "fi")
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) >= 0.98


def test_prediction_uses_entire_text(model):
    mixed_text = generate_text(1, 3000, "en") + " " + generate_text(2, 9000, "fi")
    probabilities = model.probabilities(
        pa.array([mixed_text, generate_text(3, 30, "de").upper()])
    )
    assert (
        probabilities.argmax(axis=1).tolist() == [2, 0]
        and 0.1 < probabilities[0, 1] < 0.3
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = with_edge_case_rows([generate_text(1, 50, "de"), generate_text(2, 50, "fi")])
    documents_df = table(spark, rows)
    predictions = (
        documents_df.select("text", model.prediction().alias("found"))
        .select("text", "found.*")
        .collect()
    )
    assert len(predictions) == len(rows)
    for text, language, score in predictions:
        assert (language == "und") == (score == 0) == (
            not any(map(str.isalpha, text or ""))
        ) and 0 <= score <= 1

    german_df = filter_by_language(documents_df, model, ["de"], min_score=0.9)
    assert german_df.columns == documents_df.columns
    assert [row.text for row in german_df.filter("doc_id IN (0, 2, 3)").collect()] == [
        rows[0][1]
    ] * 2


def test_training_ignores_row_order_and_partitioning_and_handles_missing_labels(
    spark, model
):
    retrained = train_language_model(
        table(spark, TRAINING_ROWS[::-1], LABELLED_SCHEMA).repartition(5),
        sample_size=90,
        steps=150,
    )
    assert all(
        map(np.array_equal, retrained.network.parameters, model.network.parameters)
    )

    empty_model = train_language_model(
        table(spark, [("some text", None)], LABELLED_SCHEMA)
    )
    assert identify_languages(
        table(spark, [(1, "some text")]), empty_model
    ).collect() == [(1, "und", 0.0)]
    filtered_df = filter_by_language(
        table(spark, [(1, "some text"), (2, "12"), (3, None)]), empty_model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_duplicates_do_not_skew_training_sample(spark, model):
    duplicates = [(generate_text(0, 60, "fi"), "fi")] * 20_000
    retrained = train_language_model(
        table(spark, [*TRAINING_ROWS, *duplicates], LABELLED_SCHEMA),
        sample_size=90,
        steps=150,
    )
    assert retrained.languages == model.languages
    assert all(
        map(np.array_equal, retrained.network.parameters, model.network.parameters)
    )


def test_windowing_and_convolution_match_reference():
    network = ByteNetwork.random((1, 2, 3, 5), 2, 3, np.random.default_rng(0))

    def predict_window(window: bytes) -> np.ndarray:
        pooled = [
            max(
                sum(row[byte, channel] for row, byte in zip(bank, window[start:]))
                for start in range(129 - len(bank))
            )
            for bank in network.filters
            for channel in range(2)
        ]
        exp_logits = np.exp(
            np.maximum(pooled + network.bias, 0) @ network.weights + network.intercept
        )
        return exp_logits / exp_logits.sum()

    def predict_text(text: bytes) -> np.ndarray:
        windows = [text[start : start + 128] for start in range(0, len(text), 124)]
        return sum(
            len(window[:124]) * predict_window(window.ljust(128)) for window in windows
        ) / len(text)

    texts = ["", "A", "x" * 123, "y" * 124, generate_text(0, 90, "fi").title()]
    actual = LanguageModel(("a", "b", "c"), network).probabilities(pa.array(texts))
    np.testing.assert_allclose(
        actual, [predict_text(f" {text.lower()}".encode()) for text in texts], rtol=1e-6
    )


def test_tied_scores_resolve_to_first_language(spark):
    network = ByteNetwork.random((1,), 2, 2, np.random.default_rng(0))
    network.weights[:] = 0
    predictions_df = identify_languages(
        table(spark, [(1, "any text")]), LanguageModel(("de", "en"), network)
    )
    assert predictions_df.collect() == [(1, "de", 0.5)]
