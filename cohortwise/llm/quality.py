"""Quality filters with cutoffs calibrated to bound the false-rejection rate, in pure Spark SQL.

Cutoffs are chosen by split fixed-sequence testing (Angelopoulos et al., "Learn then Test", 2021). One split of the
labelled documents is used to propose increasingly strict candidate cutoffs. On the held-out split, each stratum tests
them in order, stopping when an exact binomial test cannot show that the false-rejection rate is under the limit.
A Bonferroni correction is applied across strata, so the guarantee holds for all of them simultaneously.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    min_by,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from cohortwise.functions.sql import to_sql_literal, random_fraction
from cohortwise.llm.documents import (
    WORD_PATTERN,
    document_key,
    repartition_if_small,
    with_document_key,
    sanitise_text,
    words,
)
from cohortwise.llm.skew import join_lookup, prepare_join_side
from cohortwise.runtime import stage

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule is a (numerator, denominator) pair of counts. A document is rejected if the percentage exceeds the cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

# One weight per strictness level: how many bad documents a cutoff must reject to offset one false rejection.
_TRADEOFF_WEIGHTS = (1e12, 64.0, 16.0, 4.0, 1.0)

_REPEAT_WORDS_EXPR = (
    "size(array_distinct(flatten(transform(repeats, i -> array(i, i + 1, i + 2)))))"
)
_FAILS_BASE_RULES_EXPR = "n_words < 50 OR 100L * n_repeat_words > 50L * n_words"
_EXCEEDS_CUTOFF_EXPR = "array_contains(zip_with(signals, cutoffs, (signal, cutoff) -> signal > cutoff), true)"


@dataclass(frozen=True)
class RiskLimit:
    """With probability ``confidence``, no stratum's cutoffs reject more than ``false_rejection`` of its good texts.

    ``proposal_share`` is the fraction of labelled texts, sampled with ``seed``, used to propose cutoffs. The rest
    are held out for testing.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    proposal_share: float = 1 / 3
    seed: int = 0

    def __post_init__(self):
        if not all(
            0 < value < 1
            for value in (self.false_rejection, self.confidence, self.proposal_share)
        ):
            raise ValueError("Rates and shares must lie strictly between 0 and 1")


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return each document's :func:`measure_quality` columns, its stratum's ``cutoffs`` and a ``kept`` flag.

    A document is kept unless it fails the base rules or exceeds a cutoff. Strata with too few labels to certify
    any cutoffs get null ``cutoffs``, so only the base rules apply. Null is treated as a regular stratum.
    """
    metrics_df = measure_quality(documents, stratum)
    stratum_sizes = metrics_df.groupBy("stratum").agg(count("*").alias("weight"))
    cutoffs = stratum_sizes.join(
        calibrate_cutoffs(metrics_df, labels, risk).select("stratum", "cutoffs"),
        "stratum",
        "left",
    )
    joined_df = join_lookup(metrics_df, cutoffs, "stratum", spread_by="key")
    return joined_df.withColumn(
        "kept",
        F.expr(f"NOT base_failed AND NOT coalesce({_EXCEEDS_CUTOFF_EXPR}, false)"),
    )


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return the unmodified rows that :func:`evaluate_quality` flags as ``kept``."""
    rejected_keys = (
        evaluate_quality(documents, labels, stratum, risk)
        .filter("NOT kept")
        .select("key", "stratum")
        .distinct()
    )
    keyed_df = with_document_key(documents).withColumn(
        "stratum", struct(col("document")[stratum].alias("name"))
    )
    return keyed_df.join(
        prepare_join_side(rejected_keys), ["key", "stratum"], "left_anti"
    ).select("document.*")


def recheck_base_rules(df: DataFrame, is_changed: Column) -> DataFrame:
    """Drop rows whose ``text`` has changed and now fails the base rules. Unchanged texts are not re-evaluated."""
    texts = df.select(
        struct("*").alias("row"),
        words(when(is_changed, sanitise_text())).alias("words"),
    )
    counts_expr = f"inline(array(struct(array_size(words) AS n_words, {_REPEAT_WORDS_EXPR} AS n_repeat_words)))"

    # The generator blocks predicate pushdown, so the words are split and sorted only once.
    counts_df = _with_repeated_trigrams(texts).selectExpr("row", counts_expr)
    return counts_df.filter(
        f"n_words IS NULL OR NOT ({_FAILS_BASE_RULES_EXPR})"
    ).select("row.*")


def measure_quality(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute and materialise quality metrics over the full text of each document. Null text is treated as empty.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by a repeated trigram. ``base_failed`` flags texts with fewer than
    50 words or with more than half of their words repeated. ``signals`` holds the percentage for each rule in
    ``RULES``, rounded up. Metrics are computed per row and need no shuffle.
    """
    keyed_df = repartition_if_small(documents).select(
        document_key(),
        struct(col(stratum).alias("name")).alias("stratum"),
        sanitise_text(),
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(unusual, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _REPEAT_WORDS_EXPR,
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(unusual, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(unusual, r'[^\p{L}\p{M}]')",
    }
    derived_columns = {
        "words": words("text"),
        "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "unusual": regexp_replace("text", r"[a-z\s]+", ""),
    }
    signals = ", ".join(
        f"int(ceil(100 * {numerator} / greatest({denominator}, 1)))"
        for numerator, denominator in RULES.values()
    )
    return stage(
        _with_repeated_trigrams(keyed_df.withColumns(derived_columns))
        .selectExpr(
            "key",
            "stratum",
            *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
        )
        .selectExpr(
            "key.doc_id",
            "key",
            "stratum",
            *COUNT_COLUMNS,
            f"{_FAILS_BASE_RULES_EXPR} AS base_failed",
            f"array({signals}) AS signals",
        )
    )


def calibrate_cutoffs(
    metrics_df: DataFrame, labels: DataFrame, risk: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return ``cutoffs`` and test statistics (``n_good``, ``n_false``, ``p_value``) for each certified ``stratum``.

    ``labels`` has ``doc_id`` and ``quality``, where 1 means good. Null labels are ignored, and a text with conflicting
    labels counts as good. Texts are deduplicated, since duplicates are not independent samples, and texts that
    fail the base rules are excluded. The certified candidate with the fewest held-out errors is selected, with ties
    resolved to the least strict.
    """
    ground_truth = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("bool_or(quality = 1) AS good"))
    )
    labelled_df = stage(
        metrics_df.filter("NOT base_failed")
        .join(ground_truth, "doc_id")
        .groupBy("stratum", "key.text_hash", "signals")
        .agg(bool_or("good").alias("good"))
    )
    in_proposal_split = (
        F.expr(random_fraction(risk.seed, "text_hash")) < risk.proposal_share
    )
    candidate_cutoffs = _ladder(labelled_df.filter(in_proposal_split))
    holdout_df = labelled_df.filter(~in_proposal_split)
    significance = (1 - risk.confidence) / max(
        holdout_df.filter("good").select("stratum").distinct().count(), 1
    )
    stratum_window = Window.partitionBy("stratum").orderBy("rung")
    certified_df = (
        holdout_df.selectExpr(
            "*", f"posexplode({to_sql_literal(candidate_cutoffs)}) AS (rung, cutoffs)"
        )
        .groupBy("stratum", "rung", "cutoffs")
        .agg(
            F.expr("count_if(good) AS n_good"),
            F.expr(f"count_if(good AND {_EXCEEDS_CUTOFF_EXPR}) AS n_false"),
            F.expr(f"count_if(good = {_EXCEEDS_CUTOFF_EXPR}) AS n_errors"),
        )
        .withColumn(
            "p_value",
            F.expr(binomial_cdf_expr("n_false", "n_good", risk.false_rejection)),
        )
        .withColumn("worst_p_value", F.max("p_value").over(stratum_window))
        .filter(col("worst_p_value") <= significance)
    )
    best = min_by(
        struct("cutoffs", "n_good", "n_false", "p_value"), struct("n_errors", "rung")
    )
    return (
        certified_df.groupBy("stratum")
        .agg(best.alias("best"))
        .select("stratum", "best.*")
    )


def binomial_cdf_expr(successes: str, trials: str, rate: float) -> str:
    """Return SQL for the exact binomial CDF at ``successes``. Terms are computed in log space to avoid underflow."""
    log_first_term = f"{trials} * log1p({to_sql_literal(-rate)})"
    log_next_term = f"so_far.log_term + ln(({trials} - so_far.k) / (so_far.k + 1) * {to_sql_literal(rate / (1 - rate))})"
    initial_state = f"named_struct('k', 0D, 'log_term', {log_first_term}, 'total', exp({log_first_term}))"
    next_state = f"named_struct('k', so_far.k + 1, 'log_term', {log_next_term}, 'total', so_far.total + exp({log_next_term}))"
    return f"least(aggregate(array_repeat(0, int({successes})), {initial_state}, (so_far, unused) -> {next_state}).total, 1D)"


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the start positions in ``words`` of trigrams that occur more than once.

    Sorting makes equal trigrams adjacent. Integers sort much faster than strings, so trigrams are first sorted as a
    hash (high bits) packed with a position (low bits). Only those with a duplicate hash are then sorted by their words.
    """
    format_trigram = "words[{0}], words[{0} + 1], words[{0} + 2]".format
    position_bits = 31
    packed_hashes = f"transform(slice(words, 3, size(words)), (word, i) -> shiftleft(xxhash64({format_trigram('i')}), {position_bits}) | i)"
    same_hash = " OR ".join(
        f"shiftright(mark ^ get(marks, i {offset}), {position_bits}) = 0"
        for offset in ("- 1", "+ 1")
    )
    candidate_positions = f"transform(filter(marks, (mark, i) -> {same_hash}), mark -> int(mark & {2**position_bits - 1}))"
    trigrams = f"transform({candidate_positions}, i -> struct(concat_ws(' ', {format_trigram('i')}) AS words, i AS place))"
    same_words = " OR ".join(
        f"own.words = get(windows, i {offset}).words" for offset in ("- 1", "+ 1")
    )
    return (
        df.withColumn("marks", sort_array(F.expr(packed_hashes)))
        .withColumn("windows", sort_array(F.expr(trigrams)))
        .withColumn(
            "repeats", F.expr(f"filter(windows, (own, i) -> {same_words}).place")
        )
    )


def _ladder(proposal_df: DataFrame) -> list[list[int]]:
    """Return a candidate cutoff per strictness level and rule: the midpoint of those that minimise weighted cost."""
    histogram = proposal_df.selectExpr(
        "good", "posexplode(signals) AS (rule, signal)"
    ).groupBy("rule", "signal", "good")
    costs = (
        histogram.count()
        .selectExpr("*", "explode(sequence(0, 100)) AS cutoff")
        .selectExpr(
            "*", f"posexplode({to_sql_literal(_TRADEOFF_WEIGHTS)}) AS (rung, rate)"
        )
        .groupBy("rung", "rule", "cutoff")
        .agg(F.expr("sum(if(signal > cutoff, count * if(good, rate, -1), 0)) AS cost"))
    )
    optimal_ranges = costs.groupBy("rung", "rule").agg(
        F.expr("min_by(cutoff, struct(cost, cutoff)) AS low"),
        F.expr("min_by(cutoff, struct(cost, -cutoff)) AS high"),
    )
    candidate_cutoffs = [[100] * len(RULES) for _ in _TRADEOFF_WEIGHTS]
    for level, rule, low, high in optimal_ranges.collect():
        candidate_cutoffs[level][rule] = (low + high) // 2
    return candidate_cutoffs
