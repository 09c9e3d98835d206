import random
from collections import Counter
from functools import cache
from hashlib import md5
from itertools import pairwise

import numpy as np
import pytest

from darlake.llm import similarity
from darlake.llm.components import find_connected_components
from darlake.llm.dart_minhash import compute_dart_signatures
from darlake.llm.line_dedup import dedup_lines, drop_repeated_lines
from darlake.llm.near_dedup import NearDedupConfig, drop_near_duplicates, find_copies
from darlake.session import create_local_dataframe
from tests.llm.corpora import (
    components,
    make_documents_df,
    replace_random_words,
    collect_filtered_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


@cache
def word_shingles(text):
    words = split_words(text)
    return Counter(
        tuple(words[i : i + 5]) or text for i in range(max(1, len(words) - 4))
    )


def are_copies(one, other):
    one, other = word_shingles(one), word_shingles(other)
    overlap = sum(
        min(one[shingle], other[shingle]) for shingle in one.keys() & other.keys()
    )
    return overlap / (one.total() + other.total() - overlap) >= 0.8


@cache
def character_shingles(line):
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


def are_alike(one, other):
    overlap = len(character_shingles(one) & character_shingles(other))
    return (
        overlap
        / (len(character_shingles(one)) + len(character_shingles(other)) - overlap)
        >= 0.8
    )


def test_connected_components_handles_long_chains_and_hubs(spark, as_on_a_cluster):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(100, 400)),
        (501, 500),
        (501, 500),
    ]
    rows = [{"node": max(edge), "parent": min(edge)} for edge in edges]
    roots = find_connected_components(
        create_local_dataframe(spark, rows, {"node": "bigint", "parent": "bigint"})
    ).collect()
    expected = {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 400), 999], 100),
        501: 500,
    }
    assert sorted(map(tuple, roots)) == sorted(expected.items())


def test_clustering_oversized_bucket_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_TILE_WEIGHT", 12_000)
    monkeypatch.setattr(similarity, "_STRAY_TILE_WEIGHT", 24_000)
    dissimilar = [
        f"{generate_text(1, 30)} {generate_text(seed, 40)}" for seed in range(100, 250)
    ]
    texts = (
        dissimilar
        + [replace_random_words(text, 7, 1) for text in dissimilar[:25]]
        + [replace_random_words(generate_text(2, 150), n, 1) for n in range(60)]
    )
    measure = similarity.SimilarityMeasure(
        NearDedupConfig().numbered_shingles,
        lambda rows: np.zeros((len(rows), 1), "u8"),
        1,
        0.8,
    )
    distinct_df = similarity.distinct_texts(
        make_documents_df(spark, enumerate(texts)), measure
    )
    roots = dict(similarity.cluster_similar_texts(distinct_df, measure).collect())
    digests = {text: md5(text.encode()).digest() for text in texts}
    for text, cluster in components(texts, are_copies).items():
        assert roots.get(digests[text], digests[text]) == min(
            digests[member] for member in cluster
        )


@pytest.mark.parametrize(
    "elements, scale", [(1, 1.0), (8, 0.01), (300, 3.0), (20_000, 1.0), (5, 10_000.0)]
)
def test_dart_signatures_estimate_weighted_jaccard_similarity(elements, scale):
    weights_a, weights_b = (
        np.random.default_rng(elements).uniform(0.1, 2, (2, elements)) * scale
    )
    element_ids = np.arange(elements, dtype=np.uint64)
    signatures = compute_dart_signatures(
        np.repeat([0, 1], elements),
        np.tile(element_ids, 2),
        np.concatenate((weights_a, weights_b)),
        2048,
    )
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.04)
    assert np.array_equal(
        compute_dart_signatures(np.zeros(elements, int), element_ids, weights_b, 2048)[
            0
        ],
        signatures[1],
    )


NUMBERED_WORDS = [f"w{i}" for i in range(200)]
NEAR_DUPLICATE_DOCUMENTS = [
    # Threshold boundary: document 1 shares 80 of its 100 shingles with document 2, and 79 with document 3.
    (1, " ".join(NUMBERED_WORDS[:104])),
    (2, " ".join(NUMBERED_WORDS[:84])),
    (3, " ".join(NUMBERED_WORDS[21:104])),
    (4, "spam " * 50),
    (5, "SPAM, " * 55),
    (6, "spam " * 500),
    (7, "two words"),
    (8, "Two words!"),
    (9, "!?"),
    (10, replace_random_words(generate_text(9010, 40_000), 0, 300)),
    *(
        (100 + i, replace_random_words(generate_text(i % 5, 120), i, i % 4))
        for i in range(40)
    ),
    *((200 + i, generate_text(50, 30)) for i in range(300)),
    *make_edge_case_documents(),
]


@pytest.fixture(scope="module")
def classes_of_copies():
    clusters = components(
        [text or "" for _, text in NEAR_DUPLICATE_DOCUMENTS], are_copies
    )
    return [
        [row for row in NEAR_DUPLICATE_DOCUMENTS if (row[1] or "") in cluster]
        for cluster in set(clusters.values())
    ]


def get_min_doc_id(rows):
    return min((doc_id for doc_id, _ in rows if doc_id is not None), default=None)


def test_near_duplicate_clusters_match_brute_force(
    spark, as_on_a_cluster, classes_of_copies
):
    actual = list(
        map(
            tuple,
            find_copies(make_documents_df(spark, NEAR_DUPLICATE_DOCUMENTS)).collect(),
        )
    )
    expected = [
        (doc_id, get_min_doc_id(rows), len(rows))
        for rows in classes_of_copies
        for doc_id, _ in rows
    ]
    assert Counter(actual) == Counter(expected)
    assert {
        (2, 1, 2),
        (3, 3, 1),
        (5, 4, 2),
        (6, 6, 1),
        (8, 7, 2),
        (9, 9, 1),
        (9010, 10, 2),
    } <= set(actual)


def test_drop_near_duplicates_keeps_min_doc_id_per_cluster(spark, classes_of_copies):
    deduplicated = collect_filtered_documents(
        drop_near_duplicates(make_documents_df(spark, NEAR_DUPLICATE_DOCUMENTS))
    )
    assert len(deduplicated) == len(classes_of_copies)
    for rows in classes_of_copies:
        assert [row[0] for row in deduplicated if row in rows] == [get_min_doc_id(rows)]


FOOTER = generate_text(3, 30)
PAGES = [
    (1, f"Hi\n\n{FOOTER}\nHi\nHo"),
    (
        2,
        f"  Hi\r\n\n{replace_random_words(FOOTER, 1, 1)}\n{replace_random_words(FOOTER, 2, 12)}\n",
    ),
    (3, f"{FOOTER}\n\nHo"),
    *(
        (
            10 + n,
            f"{generate_text(100 + n, 12)}\n{replace_random_words(generate_text(4, 40), n, n % 6)}\n{FOOTER}",
        )
        for n in range(200)
    ),
    *make_edge_case_documents(),
]


@pytest.fixture(scope="module")
def pages_by_brute_force():
    lines_by_page = {row: (row[1] or "").split("\n") for row in PAGES}
    clusters = components(
        [
            line.strip()
            for lines in lines_by_page.values()
            for line in lines
            if line.strip()
        ],
        are_alike,
    )
    seen, results = set(), {}
    for row, lines in lines_by_page.items():
        removed = []
        for i, line in enumerate(lines):
            if line.strip() and clusters[line.strip()] in seen:
                removed.append(i)
            seen.add(clusters.get(line.strip()))
        text = "\n".join(line for i, line in enumerate(lines) if i not in removed)
        results[row] = (row[0], len(lines), len(removed), tuple(removed), text)
    return results


def test_dedup_lines_keeps_first_line_per_cluster(spark, pages_by_brute_force):
    actual = [
        (*row[:3], tuple(row.removed_lines), row.text)
        for row in dedup_lines(make_documents_df(spark, PAGES)).collect()
    ]
    assert Counter(actual) == Counter(pages_by_brute_force[row] for row in PAGES)
    assert (2, 5, 2, (0, 2), f"\n{replace_random_words(FOOTER, 2, 12)}\n") in actual


def test_drops_documents_only_when_all_content_lines_are_duplicates(
    spark, pages_by_brute_force
):
    expected = [
        (row[0], row[1] and pages_by_brute_force[row][-1])
        for row in PAGES
        if row[0] != 3
    ]
    assert Counter(
        collect_filtered_documents(drop_repeated_lines(make_documents_df(spark, PAGES)))
    ) == Counter(expected)


@pytest.mark.parametrize("operator", [dedup_lines, find_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert not operator(make_documents_df(spark, [])).collect()
