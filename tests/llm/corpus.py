"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortwise.runtime import create_local_dataframe

SYLLABLES = {
    "en": "th er on an ing ed sh wh ly ea ou st".split(),
    "de": "sch ung keit ü ß ein ge ver tz pf ach ö".split(),
    "fi": "kaa lla ssä nen kki uu tä mi ää ko vat yö".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "\n\n",
    "one",
    " two  spaces   and trailing ",
    "tab\tand\r\nline\x0bends\x0c \n x",
    "marker▁inside ▁ ▁▁ alone",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b",
    "nul\x00byte \x1c\x85 no\xa0break 　wide   separator",
    "é ́ ﬁ İ ΟΔΟΣ it's WE'LL",
    "漢字だけの文章で空白がありません 🙂👩‍👩‍👧",
    "1234567 3.14 -- !!! $%&",
    "x" * 3000,
    "ab " * 2000,
]

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key document row node size weight kept score lang_pred found shard slot group words lines line dropped "
    "stratum signals n_tokens ids tie turn count fingerprint vector usable _salt rank copies target place mass "
    "source_id cluster distance cached"
).split()


def generate_text(
    seed: int, n_words: int, language: str = "en", line_words: int = 20
) -> str:
    """Generate a synthetic text that has almost no overlap with texts from other seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Replace, insert or delete up to ``n_edits`` words at random."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], [generate_text(rng.getrandbits(32), 1, "fi")]]
        )
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Assign ids to the texts and append edge-case texts, a duplicate row, a duplicate id, null ids and extreme ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "same id, other text"),
        (None, "no id"),
        (None, None),
        (-5, "low"),
        (2**62, "high"),
    ]


def table(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
