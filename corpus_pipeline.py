"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Every result is materialized to shared storage and read
back, so a stage never recomputes an earlier one, even after executors are lost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.llm.corpus import read_corpus_table, materialize_and_release_shuffles
from darlake.llm.decontamination import drop_contaminated
from darlake.llm.jobs import fit_with_holdout, pack_for_training
from darlake.llm.line_dedup import drop_repeated_lines
from darlake.llm.near_dedup import drop_near_duplicates
from darlake.llm.quality import drop_low_quality


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(
        docs, fit_with_holdout(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, drop documents left empty, and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", keep_first_lines),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize_and_release_shuffles(stage_fn(spark, docs, sf_dir))
    return docs
