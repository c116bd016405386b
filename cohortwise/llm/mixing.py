"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998) in pure Spark SQL.

A source sampled at a rate of 1.3 gives each document one copy and a 0.3 probability of another. Independent draws would
miss the source's target by many documents. Instead, each pivotal step randomly transfers expected word count between
two documents until one is fully included or excluded; the other carries the residual into the next step. This preserves
each inclusion probability and the total expected word count, so a source ends within one document of its target.

The steps run in the nodes of a reduction tree, each passing one residual to its parent, so sources can be of any size.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_count,
    struct,
    unhex,
)

from cohortwise.functions.sql import to_sql_literal, random_fraction, random_key
from cohortwise.llm.documents import WORD_PATTERN, document_key
from cohortwise.llm.skew import join_lookup, prepare_join_side
from cohortwise.operators.ranking import with_row_number
from cohortwise.runtime import stage

# Candidates per tree node. Must not exceed 64, since each uses one bit of the node's result bitmask.
FAN_IN = 64

_DOCUMENT_COLUMNS = ("key", "source_id", "size", "source_size", "target")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = with_row_number(
        documents.select("source").distinct(), "place", [asc_nulls_last("source")]
    )
    return sources.selectExpr(
        "source",
        f"{to_sql_literal(map(float, cycle))}[int((place - 1) % {len(cycle)})] AS weight",
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to sources in proportion to their
    ``weight`` in ``weights``. Each target is capped at ``max_copies`` times the source size; the excess is
    redistributed by weight, or left unused once all sources are capped. Null is treated as a regular source.
    Sources with a missing, null or non-positive weight get no copies, nor do null texts or texts without words.
    Duplicate rows are sampled individually.

    Returns one row per input row, with ``key``, ``source_id``, ``size``, the source's ``source_size`` and ``target``,
    and ``copies``. The result depends only on the data and ``seed``, not on partitioning or row order.
    """
    if not 0 <= budget < math.inf or max_copies < 1 or max_copies % 1:
        raise ValueError(
            "A mix needs a finite budget from 0, and a whole number of copies from 1"
        )
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = stage(
        documents.select(
            document_key(),
            _source_id(),
            word_count,
            monotonically_increasing_id().alias("row"),
        )
    )
    shuffled_df = with_row_number(
        doc_sizes, "place", ["source_id", expr(random_key(seed, "key")), "key", "row"]
    )
    sources = shuffled_df.groupBy("source_id").agg(
        count("*").alias("n_docs"),
        F.min("place").alias("first_place"),
        F.sum("size").alias("source_size"),
    )
    weights_by_source = weights.filter("weight > 0 AND weight < double('inf')").groupBy(
        _source_id()
    )
    sources = stage(
        sources.join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "source_id",
            "left",
        )
    )

    targets = _with_targets(sources.fillna({"weight": 0.0}), budget, max_copies)
    source_stats = targets.selectExpr(
        "source_id", "n_docs AS weight", "first_place", "source_size", "target"
    )
    allocations = join_lookup(
        shuffled_df, source_stats, "source_id", spread_by="place"
    ).selectExpr(
        *_DOCUMENT_COLUMNS,
        "place - first_place AS node",
        "if(size > 0, target / source_size, 0D) AS rate",
        "floor(rate) AS copies",
        "size * (rate - copies) AS mass",
    )
    return _round_copy_counts(
        allocations.drop("rate"), sources.agg(F.max("n_docs")).first()[0] or 0, seed
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, **settings: float
) -> DataFrame:
    """Return the unmodified documents, replicated according to the copy counts from :func:`plan_mix`."""
    plan = plan_mix(documents, weights, **settings).filter("copies > 0")
    copy_counts = plan.groupBy("key", "source_id").agg(F.sum("copies").alias("copies"))
    keyed_df = documents.select(
        document_key(), _source_id(), struct("*").alias("document")
    )
    selected_df = keyed_df.join(
        prepare_join_side(copy_counts), ["key", "source_id"]
    ).dropDuplicates(["key", "source_id"])
    return selected_df.withColumn("copy", expr("explode(sequence(1L, copies))")).select(
        "document.*"
    )


def _source_id() -> Column:
    """Hash ``source`` to a compact, non-null join key."""
    return coalesce(unhex(md5(col("source").cast("string"))), lit(b"")).alias(
        "source_id"
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Increase the words per unit of weight, redistributing the excess from capped sources, until no more hit their cap.
    """
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (
            f"weight * {to_sql_literal(words_per_weight)} >= {max_copies} * source_size"
        )
        remaining_budget = f"{to_sql_literal(float(budget))} * sum(source_size) - {max_copies} * sum(if({is_capped}, source_size, 0))"
        n_capped, next_words_per_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"try_divide({remaining_budget}, sum(if({is_capped}, 0D, weight)))",
        ).first()
        if n_capped == prev_n_capped or next_words_per_weight is None:
            return sources.selectExpr(
                "*",
                f"least(weight * {to_sql_literal(words_per_weight)}, {max_copies} * source_size) AS target",
            )
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_capped = n_capped


def _round_copy_counts(df: DataFrame, max_source_rows: int, seed: int) -> DataFrame:
    """Round each row's ``mass`` (the expected word count of its fractional copy) to zero or one extra ``copies``."""
    resolved_dfs, level = [], 0
    while FAN_IN**level < max_source_rows:
        resolved_dfs.append(df.filter("mass = 0"))
        df = stage(
            _run_pivotal_round(df.filter("mass > 0"), _random_draw_expr(seed, level))
        )
        level = level + 1
    root_df = df.withColumn(
        "copies", expr(f"copies + int({_random_draw_expr(seed, level)} * size < mass)")
    )
    return reduce(DataFrame.unionByName, [*resolved_dfs, root_df]).select(
        *_DOCUMENT_COLUMNS, "copies"
    )


def _random_draw_expr(seed: int, level: int) -> str:
    """Return SQL for a separate uniform random draw per candidate and tree level."""
    return random_fraction(seed << 8 | level, "source_id", "node")


def _run_pivotal_round(candidates: DataFrame, draw_expr: str) -> DataFrame:
    """Reduce one level of the tree, leaving at most one candidate per node with residual ``mass``.

    In each pair, a winner is drawn with the probability that preserves both expected values. It absorbs the combined
    mass, up to its own size. If it reaches that size, it gains a copy and the other candidate carries the residual.
    Otherwise the other candidate is rounded down.
    """
    total_mass = "(held.mass + field[next].mass)"
    max_mass = f"least(field[held.at].size, {total_mass})"
    min_mass = f"greatest({total_mass} - field[next].size, 0D)"
    winner_expr = f"if(field[next].chance * ({max_mass} - {min_mass}) < held.mass - {min_mass}, held.at, next)"
    next_state_expr = f"""if({total_mass} >= field[winner].size,
        struct(held.at + next - winner AS at, {total_mass} - field[winner].size AS mass,
               held.won | shiftleft(1L, winner) AS won),
        struct(winner AS at, {total_mass} AS mass, held.won AS won))"""
    result_expr = f"""aggregate(
        slice(sequence(0, size(field)), 2, size(field) - 1),
        struct(0 AS at, field[0].mass AS mass, 0L AS won),
        (held, next) -> transform(array({winner_expr}), winner -> {next_state_expr})[0])"""

    source_columns = ["source_id", "source_size", "target"]
    node_candidates = expr(
        f"sort_array(collect_list(struct(node, key, size, copies, mass, {draw_expr} AS chance))) AS field"
    )
    return (
        candidates.groupBy(*source_columns, expr(f"node DIV {FAN_IN} AS parent"))
        .agg(node_candidates)
        .selectExpr("*", f"inline(array({result_expr}))")
        .selectExpr(
            *source_columns,
            "parent",
            "at",
            "mass",
            "won",
            "posexplode(field) AS (turn, entrant)",
        )
        .selectExpr(
            *source_columns,
            "entrant.key",
            "entrant.size",
            "parent AS node",
            "entrant.copies + getbit(won, turn) AS copies",
            "if(turn = at, mass, 0D) AS mass",
        )
    )
