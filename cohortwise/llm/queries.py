"""Predefined queries, each called as ``query(spark, sf_dir)``, over a corpus stored as a directory of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id`` and ``quality``;
``benchmark`` has ``text``; ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Tokenizer files are loaded from
the directory set in ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit

from cohortwise.llm.centroids import cluster_embeddings
from cohortwise.llm.embeddings import find_embedding_duplicates
from cohortwise.llm.importance import sample_by_weight, compute_importance_weights
from cohortwise.llm.jaccard import JaccardJoin
from cohortwise.llm.language import identify_languages, train_language_model
from cohortwise.llm.mixing import assign_cyclic_weights, plan_mix
from cohortwise.llm.packing import pack_documents
from cohortwise.llm.pieces import encode_pieces
from cohortwise.llm.quality import COUNT_COLUMNS, evaluate_quality
from cohortwise.llm.sharding import assign_shards
from cohortwise.llm.templates import drop_recurring_lines
from cohortwise.llm.token_counts import compute_length_histogram, compute_token_lengths
from cohortwise.llm.token_files import read_token_files, write_token_files
from cohortwise.llm.vocabularies import PIECE_MODEL, WORD_MODEL, get_tokenizer_path
from cohortwise.runtime import new_scratch_path


def length_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch token ids into 16 optimal length buckets, with up to 4,096 tokens per sequence and 65,536 per batch."""
    return pack_documents(
        _read_table(spark, sf_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained without the 25% ``held_out`` split."""
    documents = _read_table(spark, sf_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each document against quality thresholds that reject at most 5% of good documents per language."""
    evaluated = evaluate_quality(
        _read_table(spark, sf_dir, "documents"), _read_table(spark, sf_dir, "labels")
    )
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        col("cutoffs").isNotNull().alias("certified"),
    )


def line_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each text the lines whose template occurs in five or more distinct texts.

    Lines longer than 50 words are also removed if they occur word for word in at least two distinct texts.
    """
    cleaned = drop_recurring_lines(_read_table(spark, sf_dir, "documents"))
    return cleaned.select("document.doc_id", "text", "n_lines", "n_dropped")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents by token length, with the quantile and the truncated token total for each length."""
    return compute_length_histogram(
        compute_token_lengths(
            _read_table(spark, sf_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
        )
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with SentencePiece, and return digests of the ids and of the decoded text."""
    encoded = encode_pieces(
        _read_table(spark, sf_dir, "documents"),
        get_tokenizer_path(PIECE_MODEL),
        with_decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each label's embeddings into connected components at cosine similarity >= 0.93, keeping one of each."""
    return find_embedding_duplicates(
        _read_table(spark, sf_dir, "embeddings"), threshold=0.93, within="label"
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids as grammar-compressed shards, then read back each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        _read_table(spark, sf_dir, "documents"),
        output_dir,
        get_tokenizer_path(WORD_MODEL),
        end_id=1,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, keeping identical texts in the same shard."""
    return assign_shards(
        _read_table(spark, sf_dir, "documents"), n_shards=16
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity >= 0.9 over three-word shingles."""
    join = JaccardJoin(
        _read_table(spark, sf_dir, "documents"), n_words=3, threshold=0.9
    )
    return join.classes().select(
        "doc_id", "n_shingles", "component_id", "class_size", "kept"
    )


def importance_draw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight documents by how closely their words match the benchmark's, and sample 10% of those with 20+ words."""
    weights = compute_importance_weights(
        _read_table(spark, sf_dir, "documents"), _read_table(spark, sf_dir, "benchmark")
    )
    return sample_by_weight(weights, share=0.1).select(
        "key.doc_id", "n_features", "weight", "score", "rank"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a mix 1.5 times the corpus size, with cyclic source weights 3, 1, 2 and at most two copies per document."""
    documents = _read_table(spark, sf_dir, "documents")
    plan = plan_mix(
        documents, assign_cyclic_weights(documents, (3, 1, 2)), budget=1.5, max_copies=2
    )
    return plan.selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
    )


def centroid_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the embeddings with ten iterations of fixed-point k-means (k = 8), and include centroid digests."""
    clusters = cluster_embeddings(
        _read_table(spark, sf_dir, "embeddings"), n_clusters=8, n_rounds=10
    )
    cluster_stats = clusters.summary().selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        "sum(inertia) OVER (PARTITION BY 0) AS inertia",
        "sha2(array_join(cast(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    enriched = clusters.assignments.join(broadcast(cluster_stats), "cluster")
    return enriched.select(*clusters.assignments.columns, *cluster_stats.columns[1:])


def _read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")
