"""Boilerplate removal with a fixed-depth template tree, as used in log parsing (He et al., "Drain", 2017).

Each line is routed to a leaf by its token count and then its leading tokens; tokens containing a digit are masked
up front. Within a leaf, positions where lines differ also become wildcards, producing a template such as
``Posted by <*> on <*> in the open forum``. Lines whose template recurs across documents are dropped. A short line may
start with a variable field, such as a name, so it is also routed through a wildcard child by its trailing tokens.

Templates are derived from aggregate counts rather than line by line, so the result is independent of row order and
a leaf can span multiple tasks. A token's support is its frequency at that position within the leaf. Each line
keeps its highest-support tokens as constants: as many as ``similarity`` requires, plus any ties.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    expr,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortwise.functions.arrays import concat_ranges
from cohortwise.llm.batches import split_text_batches
from cohortwise.llm.documents import (
    WORD_PATTERN,
    document_key,
    repartition_if_small,
    with_document_key,
    words,
)
from cohortwise.llm.jaccard import JaccardJoin
from cohortwise.llm.skew import join_lookup, join_salted
from cohortwise.runtime import stage

WILDCARD_TOKEN = "<*>"

# Larger leaves are split into partitions of about this many tokens, which exchange only their token counts.
LEAF_TOKENS = 20_000

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for parsing lines and detecting recurring templates.

    The first ``depth`` tokens select the leaf. A longer line of up to ``wildcard_words`` tokens is also routed to a
    second leaf by its last ``depth`` tokens. A template keeps at least the fraction ``similarity`` of a line's
    digit-free tokens, rounded to the nearest token. It recurs if it appears in at least ``min_documents`` distinct
    texts; exact duplicates count once. A passage (a line longer than ``passage_words`` tokens) also recurs if it
    appears word for word in at least two distinct texts.

    With ``spare_copies``, near-duplicates also count once, so lines shared only among them are preserved for
    near-duplicate detection. A template that still recurs is removed from every text. Near-duplicates are the clusters
    that a default :class:`~cohortwise.llm.jaccard.JaccardJoin` finds in the full, unmodified texts.
    """

    depth: int = 2
    similarity: float = 0.7
    min_documents: int = 5
    spare_copies: bool = False
    passage_words: int = 50
    wildcard_words: int = 16

    def __post_init__(self):
        if self.depth < 0 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(
                "A tree needs a depth from 0, a similarity above 0 and up to 1, and two documents"
            )


def drop_recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each input row as a ``document`` struct, with the cleaned ``text``, ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds. Retained lines keep their content and order, and blank lines are always retained.
    A null text stays null and has zero lines. If every line is dropped, the text becomes an empty string.
    """
    lines, passages = _candidates(documents, tree)
    recurring = _filter_recurring_lines(
        lines, passages, _extract_templates(lines, tree), tree
    )
    lines_to_drop = stage(
        recurring.groupBy("key").agg(collect_set("line_no").alias("dropped"))
    )

    # A hash join avoids sorting the texts. The arrays compress too well for their staged size to justify a broadcast.
    joined = with_document_key(documents).join(
        lines_to_drop.hint("shuffle_hash"), "key", "left"
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    return joined.withColumn("lines", split("document.text", "\n")).selectExpr(
        "document",
        f"if(dropped IS NULL, document.text, array_join({retained_lines_expr}, '\\n')) AS text",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
    )


def find_recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return the document ``key``, zero-based ``line_no``, ``template_id`` and ``n_texts`` of each recurring line."""
    lines, passages = _candidates(documents, tree)
    most_frequent = expr("max(struct(n_texts, template_id)) AS widest")
    recurring = (
        _filter_recurring_lines(lines, passages, _extract_templates(lines, tree), tree)
        .groupBy("key", "line_no")
        .agg(most_frequent)
    )
    return recurring.select("key", "line_no", "widest.template_id", "widest.n_texts")


def find_recurring_templates(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each recurring ``template`` with ``n_texts``, the number of distinct texts that contain it."""
    lines, passages = _candidates(documents, tree)
    templates = stage(_extract_templates(lines, tree))
    counts = (
        _filter_recurring_lines(lines, passages, templates, tree)
        .groupBy("template_id")
        .agg(F.max("n_texts").alias("n_texts"))
    )
    passage_texts = (
        _route_lines(documents, tree)
        .filter("wording IS NOT NULL")
        .select("passage_id", "wording")
    )
    all_templates = templates.select("template_id", "template").union(passage_texts)
    return (
        all_templates.distinct()
        .join(counts, "template_id")
        .groupBy("template")
        .agg(F.max("n_texts").alias("n_texts"))
    )


def _mask_digit_tokens(tokens: Column) -> Column:
    return transform(
        tokens,
        lambda token: when(token.rlike("[0-9]"), WILDCARD_TOKEN).otherwise(token),
    )


def _route_lines(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """Route lines to their leaves. Passages also get normalised text (``wording``) and a template id (``passage_id``)."""
    n_tokens = size("tokens")
    prefix_leaf = xxhash64(
        n_tokens, _mask_digit_tokens(F.slice("tokens", 1, tree.depth))
    )
    suffix_leaf = xxhash64(
        -n_tokens,
        _mask_digit_tokens(F.slice("tokens", n_tokens - tree.depth + 1, tree.depth)),
    )
    is_short = n_tokens.between(tree.depth + 1, tree.wildcard_words)
    leaves = (
        when(is_short, array(prefix_leaf, suffix_leaf))
        .otherwise(array(prefix_leaf))
        .alias("leaves")
    )
    passage_text = when(n_tokens > tree.passage_words, array_join("tokens", " ")).alias(
        "wording"
    )
    return (
        repartition_if_small(documents)
        .select(document_key(), split("text", "\n").alias("lines"))
        .select("key", posexplode_outer("lines").alias("line_no", "line"))
        .filter(col("line").rlike(WORD_PATTERN))
        .withColumn("tokens", words("line"))
        .select(
            "key", "line_no", "line", n_tokens.alias("n_tokens"), leaves, passage_text
        )
        .withColumn(
            "passage_id",
            expr(
                "nvl2(wording, struct(leaves[0] AS leaf, xxhash64(wording) AS text), NULL)"
            ),
        )
        .withColumn("leaf", explode_outer("leaves"))
        .drop("leaves")
    )


def _candidates(
    documents: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """Return the lines in leaves large enough for a template to recur, and the locations of all passages.

    Texts treated as duplicates share the same ``origin``.
    """
    originals = stage(JaccardJoin(documents).originals()) if tree.spare_copies else None

    def with_origin(df: DataFrame) -> DataFrame:
        if originals is None:
            return df.withColumn("origin", col("key.text_hash"))
        joined = join_lookup(df, originals, "key", spread_by="line_no", how="left")
        return joined.withColumn(
            "origin", coalesce("original.text_hash", "key.text_hash")
        ).drop("original")

    lines = _route_lines(documents, tree).drop("wording")
    line_metadata = stage(lines.drop("line"))
    n_partitions = ceil(F.sum("n_tokens") / LEAF_TOKENS).alias("parts")
    leaves = (
        line_metadata.groupBy("leaf")
        .agg(count("*").alias("weight"), n_partitions)
        .filter(f"weight >= {tree.min_documents}")
    )
    candidate_lines = join_lookup(
        lines.drop("n_tokens", "passage_id"), leaves, "leaf", "key"
    )
    candidate_lines = candidate_lines.withColumn(
        "line_id", struct("leaf", xxhash64("line").alias("line"))
    )
    passages = line_metadata.filter("passage_id IS NOT NULL").selectExpr(
        "key", "line_no", "passage_id AS template_id"
    )
    return stage(with_origin(candidate_lines)), with_origin(passages)


def _extract_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each distinct ``line_id`` with its occurrence count as ``weight``, its ``template`` and ``template_id``.

    If every token contains a digit, there is nothing to generalise from and the line is its own template.
    """
    distinct_lines = lines.groupBy("leaf", "parts", "line_id", "line").agg(
        count("*").alias("uses")
    )
    distinct_lines = stage(
        distinct_lines.withColumns(
            {"part": pmod(xxhash64("line_id"), "parts"), "place": lit(0)}
        )
    )
    token_struct = expr(
        "struct(place, token, if(token RLIKE '[0-9]', NULL, support) AS support)"
    )
    lines_with_support = (
        distinct_lines.unionByName(
            _count_cross_part_tokens(distinct_lines.filter("parts > 1")),
            allowMissingColumns=True,
        )
        .repartition("leaf", "part")
        .select("*", posexplode(words("line")).alias("step", "token"))
        .withColumn("place", col("place") + col("step"))
        .withColumn(
            "support",
            F.sum("uses").over(Window.partitionBy("leaf", "part", "place", "token")),
        )
        .filter("line_id IS NOT NULL")
        .groupBy("leaf", "part", "line_id", "uses")
        .agg(sort_array(collect_list(token_struct)).alias("cells"))
    )
    similarity = Fraction(str(tree.similarity))
    n_constants_expr = f"({2 * similarity.numerator}L * size(supports) + {similarity.denominator}) DIV {2 * similarity.denominator}"
    min_support_expr = f"get(supports, int(greatest({n_constants_expr}, 1)) - 1)"
    template_token_expr = f"if(least_support IS NULL OR cell.support >= least_support, cell.token, '{WILDCARD_TOKEN}')"
    return (
        lines_with_support.withColumn(
            "supports", sort_array(array_compact("cells.support"), asc=False)
        )
        .selectExpr(
            "leaf",
            "line_id",
            "uses",
            "cells",
            f"explode(array({min_support_expr})) AS least_support",
        )
        .withColumn(
            "template",
            expr(f"array_join(transform(cells, cell -> {template_token_expr}), ' ')"),
        )
        .selectExpr(
            "line_id",
            "uses AS weight",
            "template",
            "struct(leaf, xxhash64(template) AS text) AS template_id",
        )
    )


def _count_cross_part_tokens(lines: DataFrame) -> DataFrame:
    """Count each partition's tokens in the leaf's other partitions, as single-token lines at position ``place``."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            token_lists = pc.ascii_split_whitespace(
                pc.ascii_trim_whitespace(batch["text"])
            )
            tokens = pa.table(
                batch.drop_columns("text").take(token_lists.value_parent_indices())
            )
            positions = concat_ranges(0, token_lists.value_lengths().to_numpy()).astype(
                np.int32
            )
            tokens = tokens.append_column("place", [positions]).append_column(
                "line", [token_lists.values]
            )
            counts = tokens.group_by(
                ["leaf", "part", "place", "line"], use_threads=False
            ).aggregate([("uses", "sum")])
            yield from counts.to_batches()

    partitioned = lines.selectExpr("leaf", "part", "uses", "line AS text").repartition(
        "leaf", "part"
    )
    partition_counts = stage(
        partitioned.sortWithinPartitions("leaf", "part")
        .mapInArrow(
            count_tokens,
            "leaf bigint, part bigint, place int, line string, uses_sum bigint",
        )
        .groupBy("part", struct("leaf", "place", "line").alias("field"))
        .agg(F.sum("uses_sum").alias("own"))
    )
    totals = (
        partition_counts.groupBy("field")
        .agg(F.sum("own").alias("total"), count("*").alias("weight"))
        .filter("weight > 1")
    )
    return join_salted(partition_counts, totals, "field", spread_by="part").selectExpr(
        "field.*", "part", "total - own AS uses"
    )


def _filter_recurring_lines(
    lines: DataFrame, passages: DataFrame, templates: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the recurring lines. A line may appear twice if it matches in two leaves or also as an exact passage."""
    occurrences = lines.select("key", "line_no", "origin", "line_id")
    parsed_lines = join_lookup(
        occurrences, templates.drop("template"), "line_id", spread_by="key"
    )
    return _shared(parsed_lines, tree.min_documents).union(_shared(passages, 2))


def _shared(parsed_lines: DataFrame, min_texts: int) -> DataFrame:
    n_texts = count_distinct("origin").alias("n_texts")
    counts = parsed_lines.groupBy("template_id").agg(
        count("*").alias("weight"), n_texts
    )
    recurring = counts.filter(f"n_texts >= {min_texts}")
    return join_lookup(parsed_lines, recurring, "template_id", "key").select(
        "key", "line_no", "template_id", "n_texts"
    )
