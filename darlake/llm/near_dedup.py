"""Find exact and near-duplicate documents using weighted word shingles."""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darlake.llm.arrays import (
    GOLDEN_RATIO_64,
    count_distinct,
    mix64,
    concat_ranges,
    hash_shingles,
)
from darlake.llm.corpus import digest, with_join_key, materialize_and_release_shuffles
from darlake.llm.dart_minhash import compute_dart_signatures
from darlake.llm.similarity import (
    SimilarityMeasure,
    distinct_texts,
    cluster_similar_texts,
)
from darlake.llm.words import WordBuffer
from darlake.operators.joins import lookup_join
from darlake.operators.ordering import keep_first


@dataclass(frozen=True)
class NearDedupConfig:
    """Texts are duplicates if their ``width``-word shingles have weighted Jaccard similarity of at least ``threshold``.

    Shingles are weighted by occurrence count. The default LSH bands miss 6 in 100,000 pairs at similarity 0.8.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    band_rows: int = 6

    def sign(self, texts: pa.Array) -> np.ndarray:
        """Compute a DartMinHash signature for each text."""
        return compute_dart_signatures(
            *count_distinct(*self._shingles(texts)), self.bands * self.band_rows
        )

    def numbered_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash each shingle occurrence as a distinct element, which reduces weighted Jaccard to set Jaccard."""
        hashes, offsets = self._shingles(texts)
        _, distinct_hashes, counts = count_distinct(hashes, offsets)
        return (
            mix64(
                np.repeat(distinct_hashes, counts)
                + concat_ranges(0, counts).view(np.uint64) * GOLDEN_RATIO_64
            ),
            offsets,
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBuffer(texts)
        hashes, offsets = hash_shingles(words.hashes, words.bounds, self.width)
        for text_index in np.flatnonzero(np.diff(words.bounds) == 0):
            hashes[offsets[text_index]] = int.from_bytes(
                blake2b(texts[text_index].as_py().encode(), digest_size=8).digest()
            )
        return hashes, offsets


def find_copies(
    docs: DataFrame, rules: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's doc_id with its cluster's ``class_id`` (smallest doc_id) and ``class_size`` (row count).

    A cluster is a connected component of verified duplicates. Texts are never truncated. A text shorter
    than the shingle width is a single shingle, a text without words matches only identical texts, and null
    is treated as empty. Repeated rows count as duplicates. A cluster whose ids are all null has a null
    class_id. Empty input returns no rows, and other columns are ignored.
    """
    members = _assign_clusters(docs, rules)
    clusters = materialize_and_release_shuffles(
        members.groupBy("root").agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
        )
    )
    return lookup_join(members, clusters, ["root"]).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, rules: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by ``find_copies``.

    The row with the smallest doc_id is kept, with null ids sorted last. Ties are broken by a hash of the text.
    """
    id_order = F.asc_nulls_last("doc_id")
    representatives = keep_first(
        _assign_clusters(docs, rules), ["root"], [id_order, "node"]
    ).select("node")
    hashed_docs = with_join_key(docs).select(
        "doc_id", digest(F.col("text")).alias("node"), "row"
    )
    return (
        keep_first(hashed_docs, ["node"], [id_order])
        .join(representatives, "node")
        .select("row.*")
    )


def _assign_clusters(docs: DataFrame, rules: NearDedupConfig) -> DataFrame:
    """Return (doc_id, node, root) for each row, where node is its text digest and root is its cluster's digest."""
    keyed_docs = with_join_key(docs)
    measure = SimilarityMeasure(
        rules.numbered_shingles, rules.sign, rules.bands, rules.threshold
    )
    roots = cluster_similar_texts(distinct_texts(keyed_docs, measure), measure)
    hashed_docs = materialize_and_release_shuffles(
        keyed_docs.select("doc_id", digest(F.col("text")).alias("node"))
    )
    return materialize_and_release_shuffles(
        lookup_join(hashed_docs, roots, ["node"], "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
