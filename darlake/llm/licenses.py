"""Detect the license of every file in a set of repositories, using only Spark SQL."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.llm.corpus import digest, materialize_and_release_shuffles, text_or_empty
from darlake.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from darlake.operators.joins import lookup_join
from darlake.session import create_local_dataframe

MATCH_THRESHOLD = 0.6
# The SPDX value for a license that could not be identified.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_]\w+)?(?:\.(?:txt|md|rst|lesser))?$"
)
# A line with a license keyword may be a complete notice. A line with legal terms may be part of a longer one.
_LICENSE_KEYWORD_PATTERN = r"licen[cs]e|copyright|rights\W+reserved|public\W+domain"
_LEGAL_TERM_PATTERN = (
    f"{_LICENSE_KEYWORD_PATTERN}|permi[st]|warrant|distribut|software|conditions|purpose|version|provided|copies|modif|endorse"
    "|creative commons|cc0"
)
_SPDX_TAG_PATTERN = (
    r"SPDX-License-Identifier:[ \t]*([\w.+()-]+(?: (?:AND|OR|WITH) [\w.+()-]+)*)"
)
# A title is one paragraph, and a short license has up to eight.
_PARAGRAPHS_PER_NOTICE = (1, 2, 4, 8)
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    matches_from: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Return the ids, ``license``, ``score``, ``origin`` and ``license_path`` of each (doc_id, repo, path, text) row.

    Candidate notices are extracted from anywhere in a file: each line with a license keyword, each
    sentence of such a line, the passages of adjacent lines and sentences around it, and all lines with
    legal terms concatenated. Candidates are scored against the templates by the cosine similarity of
    their unigram and bigram TF-IDF vectors. Among those scoring at least ``matches_from``, the one with
    the largest term overlap, weighted by its score, is selected. A complete header therefore ranks above
    both a partial header and one with code attached. An SPDX tag overrides text matching and scores 1.

    A license file (LICENSE, COPYING, etc.) is also scored in full and in sliding windows of paragraphs.
    The earliest window that grants a license takes precedence, because later text may cite other
    licenses or include those of bundled code.

    A file with no match inherits from the license file in the nearest enclosing directory that has one;
    ``origin`` is own, inherited or none. An unrecognised license file yields NOASSERTION and overrides
    license files in parent directories.

    Ties are broken by the greater identifier, then path. Null text is treated as empty, null repositories
    as a single repository, and a null path as being in the root directory. Every input row produces a
    result, including duplicates. Empty input returns no rows, and other columns are ignored.
    """
    metadata = materialize_and_release_shuffles(_extract_file_metadata(files))
    notices = materialize_and_release_shuffles(_extract_notices(metadata, templates))
    best_matches = _select_best_matches(
        notices,
        materialize_and_release_shuffles(
            _match_templates(notices.select("text").distinct(), templates, matches_from)
        ),
    )

    fallback_match = F.when(
        F.col("governs"),
        _build_sortable_match(F.lit(UNRECOGNISED), F.lit(0.0), F.lit(0.0)),
    )
    matched = lookup_join(
        metadata.drop("text"),
        materialize_and_release_shuffles(best_matches),
        ["notice_set"],
        "left",
    )
    scanned = materialize_and_release_shuffles(
        matched.withColumn("match", F.coalesce("match", fallback_match))
    )

    resolved = lookup_join(
        scanned,
        materialize_and_release_shuffles(_resolve_inherited_licenses(scanned)),
        ["folder"],
        "left",
    )
    has_own_match = F.col("match").isNotNull()
    effective_match = F.coalesce("match", "above.match")
    return resolved.select(
        "doc_id",
        "repo",
        "path",
        effective_match["license"].alias("license"),
        effective_match["score"].alias("score"),
        F.when(has_own_match, "own")
        .when(F.col("above").isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        F.when(has_own_match, F.col("path"))
        .otherwise(F.col("above.path"))
        .alias("license_path"),
    )


def _extract_file_metadata(files: DataFrame) -> DataFrame:
    """Extract file metadata, keeping the text only if it may contain a notice. Duplicates share a ``notice_set``."""
    text = text_or_empty()
    path = F.coalesce("path", F.lit(""))
    dir_parts = F.filter(
        F.split(F.regexp_replace(path, r"[^/]*\z", ""), "/"),
        lambda part: ~part.isin("", "."),
    )
    metadata = files.select(
        "doc_id",
        "repo",
        "path",
        F.struct("repo", dir_parts.alias("steps")).alias("folder"),
        path.rlike(_LICENSE_FILE_PATTERN).alias("governs"),
        F.when(
            path.rlike(_LICENSE_FILE_PATTERN) | _has_license_keyword(text), text
        ).alias("text"),
    )
    return metadata.withColumn(
        "notice_set", digest(F.to_json(F.struct("governs", "text")))
    )


def _has_license_keyword(text: Column) -> Column:
    return text.rlike(f"(?i){_LICENSE_KEYWORD_PATTERN}")


def _extract_legal_segments(text: Column, separator: str) -> Column:
    return F.filter(
        F.split(text, separator), lambda part: part.rlike(f"(?i){_LEGAL_TERM_PATTERN}")
    )


def _extract_notices(
    metadata: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return candidate notices as (notice_set, place, text).

    For a paragraph window, ``place`` is the index of its first paragraph. Other notices sort after all windows.
    """
    license_file_text = F.when(F.col("governs"), F.col("text")).otherwise("")
    texts = (
        metadata.filter(F.col("text").isNotNull())
        .select("notice_set", "governs", "text")
        .distinct()
    )
    with_paragraphs = texts.withColumn(
        "paragraphs", _extract_legal_segments(license_file_text, r"\n\s*\n")
    )

    def concat_paragraphs(length: int) -> Column:
        return F.array_join(F.slice("paragraphs", F.col("place") + 1, length), "\n")

    windows = with_paragraphs.select(
        "notice_set",
        "paragraphs",
        F.posexplode_outer("paragraphs").alias("place", "first"),
    ).select(
        "notice_set",
        "place",
        F.explode(
            F.array_distinct(F.array(*map(concat_paragraphs, _PARAGRAPHS_PER_NOTICE)))
        ).alias("text"),
    )

    with_last_position = with_paragraphs.withColumn("place", F.size("paragraphs"))
    lines = F.filter("legal", _has_license_keyword)
    sentences = F.flatten(
        F.transform(lines, lambda line: F.split(line, _SENTENCE_BREAK_PATTERN))
    )
    candidates = F.array_distinct(
        F.concat(
            lines, sentences, F.array(F.array_join("legal", "\n"), license_file_text)
        )
    )
    other_notices = with_last_position.withColumn(
        "legal", _extract_legal_segments(F.col("text"), "\n")
    ).select("notice_set", "place", F.explode_outer(candidates).alias("text"))
    passages = _extract_passages(
        with_last_position.select("notice_set", "place", "text"), templates
    )
    return (
        windows.unionByName(other_notices)
        .unionByName(passages)
        .filter(F.col("text") != "")
    )


def _extract_passages(
    texts: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Explode each ``text`` into passages of adjacent segments that contain a license keyword.

    Every start segment is paired with every end segment, keeping all segments in between. A passage is
    limited to twice the word count of the longest template, which leaves room for names, numbering and
    comment markers. A longer one would be mostly unrelated text, and its sub-passages are scored anyway.
    """
    tokenized_templates = (
        _known(texts.sparkSession, templates)
        .select(_tokenize(F.col("text")).alias("words"))
        .collect()
    )
    max_words = 2 * max([1, *(len(row.words) for row in tokenized_templates)])
    template_bigrams = sorted(
        {" ".join(pair) for row in tokenized_templates for pair in pairwise(row.words)}
    )
    keys = [name for name in texts.columns if name != "text"]

    def slice_segments(start: Column) -> Column:
        stop = F.least(start + max_words, F.size("pieces"))
        return F.transform(
            F.sequence(start, stop - 1), lambda index: F.get("pieces", index)
        )

    def build_passage(end_segment: Column, index: Column) -> Column:
        n_words = F.aggregate(
            F.slice("ahead.n_words", 1, index + 1), F.lit(0), lambda acc, x: acc + x
        )
        return F.when(
            end_segment["closes"] & (n_words <= max_words),
            F.array_join(F.slice("ahead.text", 1, index + 1), "\n"),
        )

    starts = F.array_compact(
        F.transform("pieces", lambda segment, index: F.when(segment["opens"], index))
    )
    return (
        _with_segments(texts, template_bigrams)
        .select(
            *keys, F.explode_outer(F.transform(starts, slice_segments)).alias("ahead")
        )
        .select(
            *keys,
            F.explode_outer(
                F.filter(F.transform("ahead", build_passage), _has_license_keyword)
            ).alias("text"),
        )
    )


def _with_segments(texts: DataFrame, template_bigrams: Sequence[str]) -> DataFrame:
    """Add ``pieces``: line and sentence segments, each flagged with whether it ``opens`` or ``closes`` a passage.

    Both flags require a license keyword or a template bigram. A mid-sentence line break inside a template
    bigram is treated as line wrapping rather than as a passage boundary.
    """

    def is_template_bigram(bigram: Column) -> Column:
        return F.coalesce(bigram.isin(*template_bigrams), F.lit(False))

    def tokenize_segment(segment: Column) -> Column:
        return F.struct(segment.alias("text"), _tokenize(segment).alias("words"))

    def wraps_to_next(segment: Column, index: Column) -> Column:
        boundary_bigram = F.concat(
            F.element_at(segment["words"], -1),
            F.lit(" "),
            F.get("parts", index + 1)["words"][0],
        )
        return is_template_bigram(boundary_bigram) & ~segment["text"].rlike(
            r"[.!?]\W*$"
        )

    def flag_boundaries(segment: Column, index: Column) -> Column:
        wraps_before = F.coalesce(F.get("wraps", index - 1), F.lit(False))
        wraps_after = F.get("wraps", index)
        has_license_text = (
            wraps_before
            | wraps_after
            | _has_license_keyword(segment["text"])
            | F.exists(_bigrams(segment["words"]), is_template_bigram)
        )
        return F.struct(
            segment["text"].alias("text"),
            F.size(segment["words"]).alias("n_words"),
            (has_license_text & ~wraps_before).alias("opens"),
            (has_license_text & ~wraps_after).alias("closes"),
        )

    segments = F.transform(
        F.split("text", rf"[\r\n]|{_SENTENCE_BREAK_PATTERN}"), tokenize_segment
    )
    return (
        texts.withColumn(
            "parts", F.filter(segments, lambda segment: F.size(segment["words"]) > 0)
        )
        .withColumn("wraps", F.transform("parts", wraps_to_next))
        .withColumn("pieces", F.transform("parts", flag_boundaries))
    )


def _select_best_matches(notices: DataFrame, matches: DataFrame) -> DataFrame:
    """Return (notice_set, match), preferring license grants, then the earliest position, then the strongest match."""
    tag = F.regexp_extract("text", _SPDX_TAG_PATTERN, 1)
    hashed_notices = notices.select(
        "notice_set", "place", digest(F.col("text")).alias("notice"), tag.alias("tag")
    )
    tag_match = F.when(
        F.col("tag") != "",
        _build_sortable_match(F.col("tag"), F.lit(1.0), F.lit(float("inf"))),
    )
    candidates = lookup_join(hashed_notices, matches, ["notice"], "left").withColumn(
        "match", F.coalesce(tag_match, "match")
    )
    weighted_overlap = F.col("match.mass") * F.col("match.score")
    best_match = F.max(
        F.struct("match.grants", -F.col("place"), weighted_overlap, "match")
    )["match"]
    return (
        candidates.filter(F.col("match").isNotNull())
        .groupBy("notice_set")
        .agg(best_match.alias("match"))
    )


def _build_sortable_match(license_id: Column, score: Column, overlap: Column) -> Column:
    """Build a struct that sorts higher for better matches. Any license grant outranks "all rights reserved"."""
    is_grant = ~license_id.isin(ALL_RIGHTS_RESERVED, UNRECOGNISED)
    return F.struct(
        is_grant.alias("grants"),
        overlap.alias("mass"),
        score.alias("score"),
        license_id.alias("license"),
    )


def _known(spark: SparkSession, templates: Mapping[str, Sequence[str]]) -> DataFrame:
    template_rows = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    return create_local_dataframe(
        spark, template_rows, {"license": "string", "text": "string"}
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{N}+(?:\.\p{N}+)?|\p{L}+"), 0)


def _bigrams(words: Column) -> Column:
    """Return the bigram starting at each word, or null for the last word."""
    return F.transform(
        words, lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1))
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram in each text."""
    words = _tokenize(F.col("text"))
    bigrams = _bigrams(F.col("words"))
    terms = texts.withColumn("words", words).select(
        *keys, F.explode(F.concat("words", bigrams)).alias("term")
    )
    return (
        terms.dropna(subset="term")
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _match_templates(
    notices: DataFrame, templates: Mapping[str, Sequence[str]], matches_from: float
) -> DataFrame:
    """Return (notice, match) for the distinct notices that match a template.

    IDF is based on the number of licenses that use a term, so a file's result does not depend on
    the other files. Only tables derived from the templates are broadcast.
    """
    template_texts = _known(notices.sparkSession, templates)
    template_terms = _compute_term_frequencies(
        template_texts.distinct().withColumn("wording", F.xxhash64("text")),
        "license",
        "wording",
    )

    def compute_idf(n_licenses: Column) -> Column:
        return 1 + F.log((1 + len(templates)) / (1 + n_licenses))

    term_idfs = template_terms.groupBy("term").agg(
        compute_idf(F.count_distinct("license")).alias("idf")
    )
    weighted = template_terms.join(F.broadcast(term_idfs), "term").withColumn(
        "weight", F.col("tf") * F.col("idf")
    )
    template_norms = weighted.groupBy("license", "wording").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    normalized_posting = F.struct(
        "license", "wording", (F.col("weight") / F.col("norm")).alias("unit")
    )
    postings = weighted.join(
        F.broadcast(template_norms), ["license", "wording"]
    ).groupBy("term", "idf")
    inverted_index = materialize_and_release_shuffles(
        postings.agg(F.collect_list(normalized_posting).alias("postings"))
    )

    # Exploded terms are much larger than their text. Repartition by notice first to avoid shuffling them.
    n_partitions = int(notices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_notices = notices.withColumn("notice", digest(F.col("text"))).repartition(
        n_partitions, "notice"
    )
    terms = _compute_term_frequencies(hashed_notices, "notice")
    weight = F.col("tf") * F.coalesce("idf", compute_idf(F.lit(0)))
    vectors = terms.join(F.broadcast(inverted_index), "term", "left").withColumn(
        "weight", weight
    )
    notice_norms = vectors.groupBy("notice").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    grouped_pairs = vectors.select("notice", "weight", F.inline("postings")).groupBy(
        "notice", "license", "wording"
    )
    dot_products = grouped_pairs.agg(
        F.sum(F.col("weight") * F.col("unit")).alias("dot")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    scored = dot_products.join(notice_norms, "notice").withColumn(
        "score", F.round(F.col("dot") / F.col("length"), 9)
    )
    match = _build_sortable_match(F.col("license"), F.col("score"), F.round("dot", 9))
    return (
        scored.filter(F.col("score") >= matches_from)
        .groupBy("notice")
        .agg(F.max(match).alias("match"))
    )


def _resolve_inherited_licenses(scanned: DataFrame) -> DataFrame:
    """Return (folder, above): the best license file in each directory, or in its nearest ancestor that has one."""
    license_files_by_folder = scanned.filter("governs").groupBy(
        F.col("folder").alias("ancestor")
    )
    folder_licenses = materialize_and_release_shuffles(
        license_files_by_folder.agg(F.max(F.struct("match", "path")).alias("file"))
    )
    folders = scanned.select("folder").distinct()
    ancestors = folders.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("folder.steps")))
    ).withColumn(
        "ancestor",
        F.struct(
            "folder.repo", F.slice("folder.steps", 1, F.col("depth")).alias("steps")
        ),
    )
    nearest_license = F.max(F.struct("depth", "file"))["file"]
    return (
        lookup_join(ancestors, folder_licenses, ["ancestor"])
        .groupBy("folder")
        .agg(nearest_license.alias("above"))
    )
