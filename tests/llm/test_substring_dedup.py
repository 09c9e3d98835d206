import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from darlake.llm import jobs
from darlake.llm.substring_dedup import remove_repeated_substrings
from darlake.llm.suffix_arrays import PrefixComparator, build_suffix_array
from tests.llm.corpora import make_documents_df, make_edge_case_documents, generate_text

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=120).map(bytes)


def deduplicate_brute_force(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + width])
        for text in texts
        for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if counts[hash(text[i : i + width])] > 1:
                duplicate_mask[i : i + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, masked in zip(text, duplicate_mask) if not masked
        )


def run_substring_dedup(spark, rows, **options):
    results = remove_repeated_substrings(
        make_documents_df(spark, rows), **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(2, 40))
def test_suffix_array_is_sorted_and_lcp_lengths_are_exact(text, depth):
    data = np.frombuffer(text * 2, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [bytes(data[offset : offset + depth]) for offset in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        PrefixComparator(data, depth).with_predecessors(suffix_array).tolist()
        == expected
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 2), st.integers(0, 9)),
        st.sets(st.integers(0, 40), min_size=1),
    )
)
def test_merging_sorted_runs_flags_duplicates_within_each_group(runs):
    entries = sorted(
        (group, shard, value)
        for (group, shard), values in runs.items()
        for value in values
    )
    data = np.frombuffer(
        b"".join(value.to_bytes(12) for _, _, value in entries), np.uint8
    )
    groups, shards, _ = np.array(entries, int).reshape(-1, 3).T
    is_repeated, is_redundant = PrefixComparator(data, 12).merge(
        np.arange(len(entries)) * 12, groups, shards
    )
    counts = Counter((group, value) for group, _, value in entries)
    assert is_repeated.tolist() == [
        counts[group, value] > 1 for group, _, value in entries
    ]
    assert np.count_nonzero(~is_redundant) == len(counts)


def test_handles_boundaries_overlaps_and_edge_case_documents(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        (1, f"A{passage[:400]}B"),
        (2, f"C{passage[:400]}D"),
        (3, f"E{passage[500:899]}F"),
        (4, f"G{passage[500:899]}H"),
        (5, "z" * 400),
        (6, "y" * 401),
        (7, f"é{generate_text(2, 90)}"),
        (8, f"©{generate_text(2, 90)}"),
        (9, f"{generate_text(3, 80)}|{generate_text(4, 20)}/{generate_text(3, 80)}"),
        (10, generate_text(9010, 40_000)[60_000:70_000]),
        (11, "ab" * 100_000),
        *make_edge_case_documents(),
    ]
    actual = run_substring_dedup(spark, rows)
    assert actual == Counter(deduplicate_brute_force(rows, 400))
    deduped = {doc_id: text for doc_id, _, _, text in actual}
    assert (
        deduped[1],
        len(deduped[3]),
        len(deduped[5]),
        deduped[6],
        deduped[7],
        deduped[9006],
    ) == (b"AB", 401, 400, b"", b"\xc3", b"")


def test_skewed_input_with_small_shards_matches_brute_force(spark, as_on_a_cluster):
    rng = random.Random(0)

    def random_text(size):
        return "".join(rng.choices("abc", k=size))

    hot_substring = random_text(30)
    rows = [
        (i, random_text(rng.randrange(40)) + hot_substring * (i % 2) + random_text(20))
        for i in range(3000)
    ]
    assert run_substring_dedup(spark, rows, width=12, shard_bytes=2000) == Counter(
        deduplicate_brute_force(rows, 12)
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_substring_dedup(spark, [])


def test_repeated_substrings_job_matches_brute_force(spark, tiny_dir):
    documents = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in deduplicate_brute_force(
            [(row["doc_id"], row["text"]) for row in documents], 400
        )
    ]
    assert sorted(
        map(tuple, jobs.repeated_substrings(spark, tiny_dir).collect())
    ) == sorted(expected)
