"""Tests for quality counts against a pure-Python reference, and for the false rejection guarantee of calibrated cutoffs."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from cohortwise import runtime
from cohortwise.llm import quality
from cohortwise.llm.quality import (
    COUNT_COLUMNS,
    RiskLimit,
    binomial_cdf_expr,
    calibrate_cutoffs,
    evaluate_quality,
    filter_by_quality,
    measure_quality,
)
from cohortwise.runtime import create_local_dataframe
from tests.llm.corpus import sort_rows, generate_text, table, with_edge_case_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_quality_counts(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def exact_binomial_cdf(successes: int, trials: int, rate: Fraction) -> float:
    return float(
        sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(successes + 1)
        )
    )


def test_quality_counts_match_reference(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        half_repeated,
        half_repeated + " x y z x y z",
        generate_text(3, 49),
        generate_text(3, 50),
        generate_text(4, 40_000),
    ]
    texts += ["a a a a", "a\n \na\n \na \na\r"]
    rows = [(*row, None) for row in with_edge_case_rows(texts)]
    metrics = measure_quality(table(spark, rows, DOCUMENTS_SCHEMA)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert sort_rows(metrics.collect()) == sort_rows(
        (doc_id, *reference_quality_counts(text)) for doc_id, text, _ in rows
    )
    assert [reference_quality_counts(text)[-1] for text in texts[:4]] == [
        False,
        True,
        True,
        False,
    ]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 10), (10, 10), (40, 1000), (130, 3000)]
    actual = (
        create_local_dataframe(spark, cases, "k bigint, n bigint")
        .selectExpr(binomial_cdf_expr("k", "n", 0.05))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(
        [exact_binomial_cdf(k, n, Fraction(1, 20)) for k, n in cases], rel=1e-9
    )
    large_sample_cdf = spark.sql(
        f"SELECT {binomial_cdf_expr('50000L', '1000000L', 0.05)}"
    ).first()[0]
    assert large_sample_cdf == pytest.approx(0.5, abs=0.005)


def test_cutoffs_apply_only_to_strata_certified_on_holdout(spark, monkeypatch):
    """Synthetic uppercase texts are labelled bad in most strata, but make up a third of the good texts in "loud"."""
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 2)
    strata = [
        ("en", 200, 0, 400),
        (None, 200, 0, 200),
        ("rare", 10, 0, 10),
        ("loud", 100, 50, 10),
    ]
    rows, labels = [], [(0, None), (0, 0), (None, 1), (-7, 1)]
    for language, n_good_lower, n_good_upper, n_bad in strata:
        for index in range(n_good_lower + n_good_upper + n_bad):
            text = generate_text(len(rows), 60)
            labels.append((len(rows), int(index < n_good_lower + n_good_upper)))
            rows.append(
                (len(rows), text if index < n_good_lower else text.upper(), language)
            )
    duplicates = [
        (10_000 + index, generate_text(1000, 60), "rare") for index in range(300)
    ]
    labels += [(doc_id, 1) for doc_id, _, _ in duplicates]
    rows += [*duplicates, rows[0], (0, "too short", "en"), (None, None, "unlabelled")]
    documents, labels = table(spark, rows, DOCUMENTS_SCHEMA), table(
        spark, labels, LABELS_SCHEMA
    )

    certified = {
        row.stratum.name: row
        for row in calibrate_cutoffs(measure_quality(documents), labels).collect()
    }
    assert certified.keys() == {"en", None, "loud"}
    for row in certified.values():
        assert row.p_value == pytest.approx(
            exact_binomial_cdf(row.n_false, row.n_good, Fraction(1, 20))
        )
        assert row.p_value < 0.05 / 4

    expected = [
        row
        for row in rows
        if not reference_quality_counts(row[1])[-1]
        and (row[1].islower() or row[2] in ("rare", "loud"))
    ]
    filtered = filter_by_quality(documents, labels)
    assert filtered.columns == documents.columns and sort_rows(
        filtered.select("doc_id", "text", "lang").collect()
    ) == sort_rows(expected)


def run_cutoff_certification(
    spark,
    monkeypatch,
    candidate_cutoffs: list[int],
    samples: list[tuple[str, int, int]],
) -> dict[str, int]:
    """Test one rule's candidate cutoffs on held-out (stratum, signal, label) samples and return certified cutoffs by stratum."""
    monkeypatch.setattr(
        quality, "_ladder", lambda _: [[cutoff] for cutoff in candidate_cutoffs]
    )
    rows = [(doc_id, *sample) for doc_id, sample in enumerate(samples)]
    labels = create_local_dataframe(
        spark, rows, "doc_id bigint, name string, signal int, quality int"
    )
    key_exprs = (
        "doc_id",
        "struct(doc_id AS text_hash) AS key",
        "struct(name) AS stratum",
    )
    metrics = labels.selectExpr(
        *key_exprs, "false AS base_failed", "array(signal) AS signals"
    )
    certified = calibrate_cutoffs(metrics, labels, RiskLimit(proposal_share=1e-12))
    return dict(certified.selectExpr("stratum.name", "cutoffs[0]").collect())


def test_significance_level_is_corrected_for_number_of_strata(spark, monkeypatch):
    """Zero false rejections give a p-value of 0.046 with 60 good texts and 0.0249 with 72."""
    assert run_cutoff_certification(spark, monkeypatch, [50], [("a", 0, 1)] * 60) == {
        "a": 50
    }
    assert run_cutoff_certification(
        spark, monkeypatch, [50], [("a", 0, 1)] * 60 + [("b", 0, 1)] * 72
    ) == {"b": 50}


def test_cutoff_search_stops_at_first_failure_and_ties_keep_earlier_candidate(
    spark, monkeypatch
):
    """The last candidate would classify every text correctly, but the one before it rejects every good text."""
    samples = [("a", 20, 1)] * 100 + [("a", 60, 0)] * 10
    assert run_cutoff_certification(spark, monkeypatch, [90, 80, 10, 40], samples) == {
        "a": 90
    }


def test_empty_labels_apply_only_base_rules_without_python_udfs(spark):
    documents = table(
        spark,
        [(1, generate_text(1, 60).upper(), "en"), (2, "short", "en")],
        DOCUMENTS_SCHEMA,
    )
    evaluated = evaluate_quality(documents, table(spark, [], LABELS_SCHEMA))
    assert sorted(evaluated.select("doc_id", "kept", "cutoffs").collect()) == [
        (1, True, None),
        (2, False, None),
    ]
    assert "Python" not in evaluated._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        RiskLimit(false_rejection=0)
