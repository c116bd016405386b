"""Language identification with a byte-level convolutional network, applied to fixed-length windows of the full text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, lit, struct

from cohortwise.functions.arrays import concat_ranges
from cohortwise.functions.sql import random_fraction
from cohortwise.llm.batches import (
    slice_by_weight,
    configure_arrow_batch_size,
    get_text_buffers,
)
from cohortwise.llm.documents import repartition_if_small, sanitise_text
from cohortwise.llm.network import ByteNetwork
from cohortwise.runtime import collect_bounded, create_local_dataframe

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"

WINDOW_BYTES = 128
FILTER_WIDTHS = (1, 2, 3, 5)

# Windows overlap just enough for the widest filter to cover every byte n-gram in the text.
_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1

# Windows per forward pass, kept small so the activations fit in the CPU cache.
_BATCH_WINDOWS = 64
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language label of each class. The model is untrained if ``languages`` is empty."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        """Average class probabilities over each text's windows, weighted by their non-overlapping byte counts."""
        data, offsets = get_text_buffers(
            pc.binary_join_element_wise(
                " ", pc.utf8_lower(texts), " " * WINDOW_BYTES, ""
            )
        )
        sizes = np.diff(offsets) - WINDOW_BYTES
        window_counts = -(-sizes // _STRIDE)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        window_offsets = _STRIDE * concat_ranges(0, window_counts)
        starts = offsets[text_indices] + window_offsets
        weights = (
            np.minimum(sizes[text_indices] - window_offsets, _STRIDE)
            / sizes[text_indices]
        )
        windows = sliding_window_view(data, WINDOW_BYTES)
        mean_probs = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            np.add.at(
                mean_probs,
                text_indices[batch],
                weights[batch, None]
                * self.network.probabilities(windows[starts[batch]]),
            )
        return mean_probs

    def prediction(self) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` (0 to 1) that depends only on the ``text`` column.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is untrained.
        Ties are broken by language sort order.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            texts = texts.cast(pa.string())
            mean_probs = np.zeros((len(texts), len(self.languages)))
            for batch in slice_by_weight(
                pc.binary_length(texts).to_numpy(), _SLICE_BYTES
            ):
                mean_probs[batch] = self.probabilities(texts[batch])
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
            labels = pc.if_else(
                has_letter,
                pa.array(self.languages).take(mean_probs.argmax(axis=1)),
                UNDETERMINED,
            )
            scores = pc.if_else(
                has_letter, np.minimum(mean_probs.max(axis=1), 1.0), 0.0
            )
            return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

        return predict(sanitise_text())


def train_language_model(
    labelled_df: DataFrame,
    sample_size: int = 4000,
    excerpt_chars: int = 1000,
    n_filters: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

    The network is fitted on a sample of at most ``sample_size`` distinct texts, stratified evenly by language.
    Each text contributes one excerpt of up to ``excerpt_chars`` characters from a pseudorandom offset. Sampling is
    based on a hash of the text, so the model does not depend on ids, partitioning or row order.
    """
    sample = _sample_excerpts(labelled_df, sample_size, excerpt_chars, seed)
    excerpts = {
        language: [(" " + text.lower()).encode() for text in sample[language]]
        for language in sorted(sample)
    }
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(FILTER_WIDTHS, n_filters, len(excerpts), rng)
    if excerpts:
        network.train(_iter_training_batches(list(excerpts.values()), rng), steps)
    return LanguageModel(tuple(excerpts), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per document; see :meth:`LanguageModel.prediction`."""
    configure_arrow_batch_size(documents.sparkSession)
    return (
        repartition_if_small(documents)
        .select("doc_id", model.prediction().alias("found"))
        .select("doc_id", "found.*")
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the unmodified rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. If it is omitted and the model is untrained, only rows
    whose text is null or has no letters are dropped.
    """
    if languages is None and not model.languages:
        return documents.filter(col("text").rlike(_LETTER_PATTERN))
    configure_arrow_batch_size(documents.sparkSession)
    prediction = model.prediction()
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    return repartition_if_small(documents).filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _sample_excerpts(
    labelled_df: DataFrame, sample_size: int, excerpt_chars: int, seed: int
) -> dict[str, list[str]]:
    """Return excerpts from a random sample of distinct texts, with an equal quota for each language.

    The initial sampling fraction targets twice the quota. If duplicates or texts without letters leave a language
    under quota, only that language is resampled, with its fraction scaled up to cover the shortfall.
    """
    texts_df = labelled_df.filter("lang IS NOT NULL").select("lang", sanitise_text())
    counts = collect_bounded(
        texts_df.groupBy("lang").count(), "languages", sample_size
    ).to_pylist()
    quota = sample_size // max(len(counts), 1)
    start_expr = f"1 + int(pmod(xxhash64(text), greatest(length(text) - {excerpt_chars} + 1, 1)))"
    entry_expr = (
        f"struct(draw, substring(text, {start_expr}, {excerpt_chars}) AS excerpt)"
    )
    excerpts, fractions = {}, {row["lang"]: 2 * quota / row["count"] for row in counts}
    while fractions:
        fractions_df = create_local_dataframe(
            labelled_df.sparkSession, fractions.items(), "lang string, share double"
        )
        excerpts.update(
            texts_df.join(broadcast(fractions_df), "lang")
            .withColumn("draw", expr(random_fraction(seed, "text")))
            .filter((col("draw") < col("share")) & col("text").rlike(_LETTER_PATTERN))
            .groupBy("lang")
            .agg(
                expr(
                    f"slice(sort_array(collect_set({entry_expr})), 1, {quota}).excerpt"
                )
            )
            .collect()
        )
        sampled_counts = {
            language: len(excerpts.get(language, ()))
            for language, fraction in fractions.items()
            if fraction < 1
        }
        fractions = {
            language: fractions[language] * 2 * quota / max(n, 1)
            for language, n in sampled_counts.items()
            if n < quota
        }
    return excerpts


def _iter_training_batches(
    excerpts: list[list[bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of random windows and labels indefinitely, sampling languages uniformly.

    About half of the windows are truncated and padded to mimic the end of a text.
    """
    while True:
        labels = rng.integers(len(excerpts), size=_BATCH_WINDOWS)
        sizes = np.minimum(
            rng.integers(8, 2 * WINDOW_BYTES, size=_BATCH_WINDOWS), WINDOW_BYTES
        )
        windows = []
        for label, size, (excerpt_draw, offset_draw) in zip(
            labels.tolist(), sizes.tolist(), rng.random((len(labels), 2))
        ):
            excerpt = excerpts[label][int(excerpt_draw * len(excerpts[label]))]
            start = int(offset_draw * max(len(excerpt) - size + 1, 1))
            windows.append(excerpt[start : start + size].ljust(WINDOW_BYTES))
        yield np.frombuffer(b"".join(windows), np.uint8).reshape(
            -1, WINDOW_BYTES
        ), labels
