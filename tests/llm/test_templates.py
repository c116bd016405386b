"""Tests for recurring line templates on synthetic pages and against a pure-Python reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortwise import runtime
from cohortwise.llm import queries, skew, templates
from cohortwise.llm.templates import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpus import (
    sort_rows,
    apply_random_edits,
    generate_text,
    table,
    with_edge_case_rows,
)


def page(seed: int) -> str:
    """Generate a synthetic page with unique body text between a templated byline and a fixed footer."""
    byline = (
        f"Posted by {generate_text(seed, 1, 'fi')} on 2024-01-{seed} in the open forum"
    )
    return "\n".join([byline, generate_text(seed, 40), "", "All  rights\treserved."])


def group_near_duplicates(texts: set[str]) -> dict[str, frozenset[str]]:
    """Cluster texts by merging every pair whose five-word shingles have a Jaccard similarity of at least 0.8."""
    words_by_text = {
        text: tuple(words) for text in texts if (words := text.encode().lower().split())
    }
    shingles = {
        text: {words[start : start + 5] for start in range(max(len(words) - 4, 1))}
        for text, words in words_by_text.items()
    }
    clusters = {text: frozenset([text]) for text in shingles}
    for left, right in combinations(shingles, 2):
        if 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return clusters


def reference_template_removal(rows: list[tuple], tree: TemplateTree) -> list[tuple]:
    def get_fields_per_leaf(line):
        tokens = line.encode().split()
        masked = [b"<*>" if re.search(rb"\d", token) else token for token in tokens]
        leaves = [(len(tokens), *masked[: tree.depth])] * bool(tokens)
        leaves += [(len(tokens), "any", *masked[-tree.depth :])] * (
            tree.depth < len(tokens) <= tree.wildcard_words
        )
        return [
            [(leaf, position, token) for position, token in enumerate(tokens)]
            for leaf in leaves
        ]

    def extract_template(fields):
        field_support = {
            field: support[field] for field in fields if not re.search(rb"\d", field[2])
        }
        if not field_support:
            return tuple(fields)
        n_constants = max(
            math.floor(
                Fraction(str(tree.similarity)) * len(field_support) + Fraction(1, 2)
            ),
            1,
        )
        return tuple(
            field
            for field in field_support
            if field_support[field] >= sorted(field_support.values())[-n_constants]
        )

    def get_template_thresholds(line):
        passage_thresholds = [(tuple(line.encode().split()), 2)] * (
            len(line.encode().split()) > tree.passage_words
        )
        return [
            (extract_template(fields), tree.min_documents)
            for fields in get_fields_per_leaf(line)
        ] + passage_thresholds

    def should_keep(line):
        return all(
            len(texts_by_template[template]) < threshold
            for template, threshold in get_template_thresholds(line)
        )

    lines = [(text, line) for _, text in rows for line in (text or "").split("\n")]
    support = Counter(
        field
        for _, line in lines
        for fields in get_fields_per_leaf(line)
        for field in fields
    )
    texts_by_template = defaultdict(set)
    clusters = (
        group_near_duplicates({text for _, text in rows if text})
        if tree.spare_copies
        else {}
    )
    for text, line in lines:
        for template, _ in get_template_thresholds(line):
            texts_by_template[template].add(clusters.get(text, text))
    return [
        (doc_id, text and "\n".join(filter(should_keep, text.split("\n"))))
        for doc_id, text in rows
    ]


def test_templates_match_short_lines_and_leading_wildcards_but_not_short_prose(spark):
    """The bylines are synthetic."""
    bylines = [
        "Posted by {}",
        "Written by {} {} for News",
        "{} wrote this message in the open forum today",
    ]
    bodies = [
        (seed, generate_text(seed, 60, line_words=3 + seed % 14)) for seed in range(100)
    ]
    names = [
        generate_text(seed, 6, "fi").replace(" ", "", 4).split() for seed in range(100)
    ]
    documents = table(
        spark,
        [
            (n, "\n".join([body, *(x.format(*names[n]) for x in bylines)]))
            for n, body in bodies
        ],
    )
    assert sort_rows(
        drop_recurring_lines(documents).select("document.doc_id", "text").collect()
    ) == sort_rows(bodies)
    assert dict(find_recurring_templates(documents).collect()) == {
        line.replace("{}", "<*>"): 100 for line in bylines
    }


def test_removes_boilerplate_and_preserves_other_lines(spark):
    rare_footer_texts = [
        generate_text(50 + seed, 9) + "\nOnly four texts say this" for seed in range(4)
    ]
    rows = with_edge_case_rows(
        [
            *map(page, range(8)),
            "All rights reserved.",
            *rare_footer_texts,
            *[generate_text(99, 30)] * 6,
        ]
    )
    documents = table(spark, rows)
    assert sorted(find_recurring_templates(documents).collect()) == [
        ("All rights reserved.", 9),
        ("Posted by <*> on <*> in the open forum", 8),
    ]
    expected_by_text = {
        page(seed): (generate_text(seed, 40) + "\n", 5, 2) for seed in range(8)
    } | {"All rights reserved.": ("", 1, 1)}
    expected_by_text[None] = (None, 0, 0)
    expected = [
        (doc_id, text, *(expected_by_text.get(text) or (text, text.count("\n") + 1, 0)))
        for doc_id, text in rows
    ]
    actual = drop_recurring_lines(documents).select(
        "document.doc_id", "document.text", "text", "n_lines", "n_dropped"
    )
    assert sort_rows(actual.collect()) == sort_rows(expected)


@pytest.mark.parametrize("by_shuffles", [False, True])
def test_template_removal_matches_reference_on_random_logs(
    spark, monkeypatch, by_shuffles
):
    if by_shuffles:
        monkeypatch.setattr(templates, "LEAF_TOKENS", 150)
        monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    rng = random.Random(1)
    tokens = ["get", "put", "ok", "é", "x7", "42", "disk"]
    lines = [
        " ".join(rng.choices(tokens, [9, 4, 3, 1, 2, 2, 1], k=rng.randint(0, 7)))
        for _ in range(900)
    ]
    rows = with_edge_case_rows(
        "\n".join(lines[start : start + 6]) for start in range(0, 900, 6)
    )
    tree = TemplateTree(depth=1, min_documents=4, passage_words=4)
    expected = reference_template_removal(rows, tree)
    assert 200 < sum(len((text or "").splitlines()) for _, text in expected) < 700
    actual = drop_recurring_lines(table(spark, rows), tree).select(
        "document.doc_id", "text"
    )
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_spare_copies_option_preserves_near_duplicates(spark):
    near_duplicates = [
        apply_random_edits(generate_text(77, 200), seed, 2) for seed in range(12)
    ]
    documents = table(spark, list(enumerate([*near_duplicates, *map(page, range(8))])))
    cleaned = drop_recurring_lines(documents, TemplateTree(spare_copies=True))
    dropped_counts = dict(cleaned.select("document.doc_id", "n_dropped").collect())
    assert [dropped_counts[doc_id] for doc_id in range(20)] == [0] * 12 + [2] * 8


def clean_preserving_near_duplicates(spark, rows: list[tuple]) -> list[tuple]:
    cleaned = drop_recurring_lines(table(spark, rows), TemplateTree(spare_copies=True))
    return sort_rows(cleaned.select("document.doc_id", "text").collect())


def test_line_templates_query_matches_reference_on_stored_documents(
    spark, data_dir, tmp_path
):
    stored_texts = pq.read_table(data_dir / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    rows = with_edge_case_rows([*stored_texts, *map(page, range(8))])
    pq.write_table(
        pa.table(list(zip(*rows)), names=["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    actual = queries.line_templates(spark, str(tmp_path)).select("doc_id", "text")
    assert (
        sort_rows(actual.collect())
        == sort_rows(reference_template_removal(rows, TemplateTree()))
        != sort_rows(rows)
    )


def test_template_removal_matches_reference_on_near_duplicate_groups(spark):
    """Use synthetic groups of 2 to 11 edited copies, above and below the similarity threshold, with a common or rare footer."""
    footers = [
        "All rights reserved.",
        "All rights reserved.",
        "Few groups end in this way",
    ]
    bodies = [
        generate_text(group, 120, line_words=15 * (1 + group % 4))
        for group in range(10)
    ]
    rows = with_edge_case_rows(
        f"{apply_random_edits(body, 20 * group + copy_index, copy_index % 5)}\n{footers[group % 3]}"
        for group, body in enumerate(bodies)
        for copy_index in range(2 + group)
    )
    expected = sort_rows(
        reference_template_removal(rows, TemplateTree(spare_copies=True))
    )
    assert expected not in (
        sort_rows(rows),
        sort_rows(reference_template_removal(rows, TemplateTree())),
    )
    assert clean_preserving_near_duplicates(spark, rows) == expected


def test_large_near_duplicate_cluster_does_not_prevent_footer_removal(spark):
    near_duplicates = [
        f"{generate_text(77, 200)}\n{generate_text(seed, 2, 'fi')}"
        for seed in range(20)
    ]
    bodies = list(
        enumerate([*near_duplicates, *(generate_text(seed, 60) for seed in range(30))])
    )
    assert clean_preserving_near_duplicates(
        spark, [(doc_id, f"{body}\nAll rights reserved.") for doc_id, body in bodies]
    ) == sort_rows(bodies)


def test_removes_boilerplate_from_texts_below_near_duplicate_threshold(spark):
    same_prefix_bodies = [
        f"Once upon a time {generate_text(seed, 30, line_words=30)}"
        for seed in range(5)
    ]
    expected_by_text = {
        f"{body}\nAll rights reserved.": body for body in same_prefix_bodies
    }
    for body in (generate_text(seed, 60, line_words=10) for seed in range(10, 15)):
        expected_by_text[f"{generate_text(88, 60, line_words=30)}\n{body}"] = body
    expected_by_text |= {f"Page {number} of the archive": "" for number in range(5)}
    assert clean_preserving_near_duplicates(
        spark, list(enumerate(expected_by_text))
    ) == sort_rows(enumerate(expected_by_text.values()))


@pytest.mark.parametrize("by_shuffles", [False, True])
def test_near_duplicate_cluster_counts_once_regardless_of_doc_ids(
    spark, monkeypatch, by_shuffles
):
    if by_shuffles:
        monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    bodies = [
        (
            doc_id,
            f"{generate_text(seed, 100)}\n{generate_text(10 * seed + copy_index, 2, 'fi')}"
            + "\nOnly four say this" * (seed < 4),
        )
        for seed, doc_id in enumerate([None, None, 1, 1, 2])
        for copy_index in range(3)
    ]
    bodies.append(bodies[-1])
    assert clean_preserving_near_duplicates(
        spark, [(doc_id, f"{body}\nAll rights reserved.") for doc_id, body in bodies]
    ) == sort_rows(bodies)


def test_removes_long_lines_shared_by_at_least_two_distinct_texts(spark):
    shared_line, frequent_line, duplicate_doc_line, shared_prefix = (
        generate_text(seed, 51, line_words=51) for seed in range(100, 104)
    )
    shorter_line = generate_text(104, 50, line_words=50)
    dropped_lines = [f"{shared_line} 7", f" {shared_line}\t7", *[frequent_line] * 5]
    retained_lines = [
        shorter_line,
        shorter_line,
        f"{shared_prefix} 1",
        f"{shared_prefix} 2",
    ]
    cases = [
        (f"{generate_text(seed, 9)}\n{line}", generate_text(seed, 9))
        for seed, line in enumerate(dropped_lines)
    ]
    cases += [
        (f"{generate_text(seed, 9)}\n{line}",) * 2
        for seed, line in enumerate(retained_lines, 10)
    ]
    texts, expected = zip(
        *cases, *[(f"{duplicate_doc_line}\n{duplicate_doc_line}",) * 2] * 2
    )
    documents = table(spark, list(enumerate(texts)))
    assert sort_rows(
        drop_recurring_lines(documents).select("document.doc_id", "text").collect()
    ) == sort_rows(enumerate(expected))
    assert sort_rows(find_recurring_templates(documents).collect()) == sort_rows(
        [(f"{shared_line} 7", 2), (frequent_line, 5)]
    )
    assert (
        sorted(row.n_texts for row in find_recurring_lines(documents).collect())
        == [2] * 2 + [5] * 5
    )
