"""Queries that run each operator with its production settings on a full table in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.llm.decontamination import find_contamination
from bayflow.llm.exact_dedup import find_copies
from bayflow.llm.language import identify_languages, train_language_model
from bayflow.llm.line_dedup import drop_common_lines
from bayflow.llm.mixing import MixtureLevel, sample_mixture
from bayflow.llm.quality import score_quality, train_quality
from bayflow.llm.simhash import find_near_copies
from bayflow.llm.text import count_words
from bayflow.llm.tokens import Vocabulary, count_tokens
from bayflow.llm.toxicity import score_toxicity, train_toxicity
from bayflow.llm.training import in_fold
from bayflow.operators.relational import spread
from bayflow.sources.dataset import table_path

DECISION_THRESHOLD = 0.7

# Target mixture. Unlisted sources default to "web"; sources with the same domain and language are weighted equally.
DOMAIN_SOURCES = {
    "curated": ["src1", "src2", "src3"],
    "community": ["src4", "src5", "src6", "src7", "src8", "src9"],
}
DOMAIN_WEIGHTS = {"web": 0.5, "curated": 0.2, "community": 0.3}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
OTHER_LANGUAGE_WEIGHT = 0.05


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file across all cores. Large tables are not shuffled."""
    return spread(read(spark, data_dir, "documents"), "doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the smallest id in its connected component.

    Documents are linked when their fingerprints have a Hamming distance of at most 2.
    """
    components = find_near_copies(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One of three folds is excluded from training and flagged as ``held_out``."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(folds=3, fold=1)
    model = train_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _apply_threshold(score_toxicity(docs, model), held_out)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that ``build_target_mixture`` samples for each epoch, with the number of tokens used."""
    mixture = build_target_mixture(read(spark, data_dir, "documents"))
    return mixture.select(
        "doc_id",
        F.col("leaf")[0].alias("domain"),
        "lang",
        "source",
        "epoch",
        "n_tokens",
        "n_used",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines of 20+ characters that occur in 3+ documents; return line counts and a hash of the remaining text."""
    deduplicated = drop_common_lines(
        read(spark, data_dir, "documents"), min_length=20, min_documents=3
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, treating a public 32,000-piece vocabulary as a unigram model."""
    vocabulary = Vocabulary.from_sentencepiece("piece_bpe_32k.model", ranked=True)
    return count_tokens(_read_documents(spark, data_dir), vocabulary)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and ``n_chars``. One of four folds is ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(folds=4, fold=2)
    labels = _read_training_labels(spark, data_dir, "quality", held_out)
    return _apply_threshold(
        score_quality(docs, train_quality(docs, labels, [F.floor(F.log2("n_chars"))])),
        held_out,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's 5-word shingles."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, shingle_words=5, threshold=0.8).drop(
        "document"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    groups = find_copies(read(spark, data_dir, "documents"), keep="largest")
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and span count. One of three folds is ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(folds=3, fold=1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        n_spans,
    )


def build_target_mixture(docs: DataFrame) -> DataFrame:
    """Sample ``docs`` to the target weights, with their word count as the budget and at most two epochs per source."""
    domain = F.lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    levels = [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return sample_mixture(docs, levels, count_words("text"), max_epochs=2, seed=42)


def _read_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: Column
) -> DataFrame:
    return (
        read(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(column).alias("label"))
    )


def _apply_threshold(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
