"""Column expressions and DataFrame helpers shared by all document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

from cohortwise.runtime import get_parallelism

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Minimum input split size: a Spark file scan gets at most one task per this many bytes.
_MIN_SPLIT_BYTES = 4 << 20


def sanitise_text() -> Column:
    """Return ``text`` with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def words(text: Column | str) -> Column:
    """Split a text into its words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a join key from the id and text hash, so results match the right rows when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add the join ``key`` and nest each row in a ``document`` struct to avoid collisions with intermediate columns."""
    return documents.select(document_key(), struct("*").alias("document"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame if it is too small for its scan to use all cores; larger inputs are not shuffled."""
    parallelism = get_parallelism(df.sparkSession)
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(parallelism)
        if estimated_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )
