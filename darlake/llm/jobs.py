"""Jobs that run the corpus operators with production settings, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.llm.additive_model import AdditiveModel
from darlake.llm.corpus import read_corpus_table
from darlake.llm.decontamination import find_contamination
from darlake.llm.line_dedup import dedup_lines
from darlake.llm.near_dedup import find_copies
from darlake.llm.neighbours import find_nearest_neighbours
from darlake.llm.packing import pack_documents
from darlake.llm.quality import QUALITY_THRESHOLD, fit_quality_model, score_quality
from darlake.llm.substring_dedup import remove_repeated_substrings
from darlake.llm.token_counts import count_tokens
from darlake.llm.tokens import Vocabulary

COUNTING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document statistics and a hash of the remaining text."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a summary of the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_copies(read_corpus_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose ID is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0), NUM_NEIGHBOURS
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    vocabulary = Vocabulary.load(COUNTING_VOCABULARY, tokenizer_dir)
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_with_holdout(docs, read_corpus_table(spark, data_dir, "labels"))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document chunk."""
    return pack_for_training(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def fit_with_holdout(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the quality model, holding out a quarter of the labels for evaluation."""
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_documents`` with the production vocabulary."""
    return pack_documents(
        docs, Vocabulary.load(PACKING_VOCABULARY, tokenizer_dir), END_OF_DOCUMENT
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
