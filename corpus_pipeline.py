"""Build training batches from raw documents: filter by language and quality, deduplicate lines and texts, and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the previous stage's
full output. All but the last preserve the columns of ``docs``, regardless of their names. Every stage reads texts
without truncation, treats rows with null IDs like any other, and returns an empty DataFrame for empty input.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cohortwise.llm.jaccard import JaccardJoin
from cohortwise.llm.language import filter_by_language, train_language_model
from cohortwise.llm.packing import pack_documents
from cohortwise.llm.quality import filter_by_quality, recheck_base_rules
from cohortwise.llm.templates import TemplateTree, drop_recurring_lines
from cohortwise.llm.vocabularies import PIECE_MODEL, get_tokenizer_path
from cohortwise.runtime import trigger_context_cleanup
from cohortwise.sources.output import OutputFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_stage_cleanup(apply: Stage) -> Stage:
    """Wrap a stage to release unused intermediate data before it starts and again before its output is written."""

    @wraps(apply)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        trigger_context_cleanup(spark)
        result_df = apply(spark, docs, sf_dir)
        trigger_context_cleanup(spark)
        return result_df

    return wrapper


@_with_stage_cleanup
def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass a 0.5 probability threshold for one of the corpus's labelled languages.

    Null texts and texts with no letters are dropped. Rows without ``lang`` are still scored. Duplicate rows get the
    same result.
    """
    return filter_by_language(docs, train_language_model(docs), min_score=0.5)


@_with_stage_cleanup
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the thresholds certified against the ``labels`` table.

    Null or empty texts are dropped, and thresholds are inclusive. A null ``lang`` forms its own stratum. Duplicate
    rows get the same result.
    """
    return filter_by_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


@_with_stage_cleanup
def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring template lines and update ``n_chars``. Near-duplicates are left intact for the next stage.

    Modified documents are rechecked against the base quality rules, so any left with under 50 words are dropped.
    Unmodified documents are kept, even if null or empty. Duplicate rows count as one text and get the same result.
    """
    is_changed = col("n_dropped") > 0
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("text")).otherwise(col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    cleaned_df = recheck_base_rules(
        drop_recurring_lines(docs, TemplateTree(spare_copies=True)), is_changed
    )
    return cleaned_df.select(document.alias("document")).select("document.*")


@_with_stage_cleanup
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component, linking pairs with five-word shingle Jaccard similarity >= 0.8.

    The smallest ID is kept (nulls last), and duplicate rows collapse to one. Texts with no words never match and are
    always kept.
    """
    return JaccardJoin(docs, n_words=5, threshold=0.8).survivors()


@_with_stage_cleanup
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into sequences of token ``ids``, each assigned a position in a length-bucketed batch.

    Long texts are split into several sequences, and null or empty texts yield only the EOS token. Duplicate rows are
    all packed.
    """
    return pack_documents(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", filter_language),
    ("quality_rules", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training batches.

    Each stage's output is written as ``<stage>.parquet`` and read back for the next stage. Outputs go to
    ``output_path``, overwriting any previous run, or to a new scratch directory if no path is given.
    """
    output = (
        OutputFolder(spark, output_path)
        if output_path
        else OutputFolder.scratch(spark, "corpus")
    )
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for stage_name, stage_fn in STAGES:
        docs = output.write_parquet(
            f"{stage_name}.parquet", stage_fn(spark, docs, sf_dir)
        )
    return docs
