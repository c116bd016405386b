"""Exact token statistics from a single histogram of token lengths.

Documents are encoded once and counted by length. Suffix sums over that histogram then give totals,
quantiles and the effect of any context limit without rescanning the texts.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, expr, lit

from cohortwise.functions.sql import to_sql_literal
from cohortwise.llm.batches import split_text_batches
from cohortwise.llm.chunks import SLICE_BYTES, Encoder
from cohortwise.llm.documents import repartition_if_small, sanitise_text
from cohortwise.runtime import stage

# Width of the length bands that partition the suffix sums. Texts are under 2^31 bytes, so there are at most 2^17 bands.
BAND_LENGTHS = 1 << 14


def compute_token_lengths(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, the full text's token count excluding special tokens (0 for null)."""
    encoder = Encoder(documents.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = encoder.table()
        for batch in split_text_batches(batches, SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": table.count(batch["text"])}
            )

    return (
        repartition_if_small(documents)
        .select("doc_id", sanitise_text())
        .mapInArrow(count_tokens, "doc_id bigint, n_tokens bigint")
    )


def compute_length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens`` value, treating null as 0.

    ``n_docs`` is the number of documents of that length. ``docs_from`` and ``tokens_from`` are suffix sums: the number
    of documents at least that long and their total tokens. ``quantile`` is the fraction of documents at most that long,
    and ``truncated_tokens`` is what remains of ``total_tokens`` after truncating every document to that length.
    """
    length = coalesce("n_tokens", lit(0)).cast("bigint").alias("n_tokens")
    length_counts = lengths.groupBy(length).agg(count("*").alias("n_docs"))
    bins = stage(
        length_counts.selectExpr(
            "*", "n_tokens * n_docs AS tokens", f"n_tokens DIV {BAND_LENGTHS} AS band"
        )
    )
    band_totals = bins.groupBy("band").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("tokens").alias("tokens")
    )
    band_offsets = band_totals.selectExpr(
        "band",
        "sum(n_docs) OVER (PARTITION BY 0 ORDER BY band DESC) - n_docs AS later_docs",
        "sum(tokens) OVER (PARTITION BY 0 ORDER BY band DESC) - tokens AS later_tokens",
        "sum(n_docs) OVER (PARTITION BY 0) AS total_docs",
        "sum(tokens) OVER (PARTITION BY 0) AS total_tokens",
    )
    band_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    suffix_sums = {
        "docs_from": F.sum("n_docs").over(band_window) + col("later_docs"),
        "tokens_from": F.sum("tokens").over(band_window) + col("later_tokens"),
    }
    cumulative_bins = bins.join(broadcast(band_offsets), "band").withColumns(
        suffix_sums
    )
    return cumulative_bins.selectExpr(
        "n_tokens",
        "n_docs",
        *suffix_sums,
        "(total_docs - docs_from + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_from + n_tokens * docs_from AS truncated_tokens",
        "total_docs",
        "total_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, shares: Sequence[float]
) -> DataFrame:
    """For each ``share``, return the minimum length ``n_tokens`` that covers at least that fraction of documents."""
    exploded = histogram.selectExpr(
        "n_tokens",
        "quantile",
        f"explode({to_sql_literal(map(float, shares))}) AS share",
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut`` (documents truncated), ``tokens_lost`` and ``tokens_kept`` for each ``context_limit``."""
    exploded = histogram.selectExpr(
        "*", f"explode({to_sql_literal(limits)}) AS context_limit"
    )
    tokens_lost_expr = (
        "max(if(n_tokens > context_limit, tokens_from - context_limit * docs_from, 0))"
    )
    return exploded.groupBy("context_limit").agg(
        expr("max(if(n_tokens > context_limit, docs_from, 0)) AS docs_cut"),
        expr(f"{tokens_lost_expr} AS tokens_lost"),
        expr(f"max(total_tokens) - {tokens_lost_expr} AS tokens_kept"),
    )
