from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from darlake.llm import jobs, jobs_sql
from darlake.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from darlake.llm.wu_manber import PatternSet
from darlake.session import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    collect_filtered_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

QUESTION_WORDS = generate_text(1, 25).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION_WORDS)),
    *[(10, " ".join(QUESTION_WORDS[5:20]))] * 2,
    (3, "Two, words"),
    (None, "x"),
    (5, None),
    (6, "..."),
    (7, generate_text(9010, 40_000)[-200:]),
]
DOCUMENT_ROWS = [
    (
        1,
        f"{generate_text(2, 7)} {' '.join(QUESTION_WORDS[:10])} {generate_text(3, 7)} {' '.join(QUESTION_WORDS[8:20])}",
    ),
    (2, " ".join(QUESTION_WORDS[:9])),
    (3, " ".join(QUESTION_WORDS[9:18])),
    (4, ",\n ".join(QUESTION_WORDS).encode().upper().decode()),
    (5, "TWO words; two swords, atwo words"),
    (6, "x xx x"),
    *make_edge_case_documents(),
]


def make_benchmark_df(spark, items):
    schema = {"item_id": "bigint", "text": "string"}
    return create_local_dataframe(
        spark, [dict(zip(schema, item)) for item in items], schema
    )


def find_contamination_brute_force(doc_id, text):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_words(item_text)
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + ngram_size])
            for pos in range(len(item_words) - ngram_size + 1)
        } - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + ngram_size]) in ngrams:
                matched_positions.update(range(pos, pos + ngram_size))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return (
        doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(matched_positions)),
        tuple(sorted(matched_item_ids)),
    )


@settings(deadline=None)
@given(
    st.text("ab", min_size=1, max_size=200),
    st.lists(st.tuples(st.integers(0, 200), st.integers(1, 70))),
)
def test_pattern_search_finds_all_occurrences(base_text, slices):
    text = (base_text * 7).encode()
    starts = np.array([start % len(text) for start, _ in slices], int)
    ends = np.minimum(
        starts + np.array([length for _, length in slices], int), len(text)
    )
    data = np.frombuffer(text, np.uint8)
    matches = [
        pair
        for batch in PatternSet(data, starts, ends).search(data)
        for pair in zip(*batch)
    ]
    patterns = list(enumerate(text[start:end] for start, end in zip(starts, ends)))
    assert sorted(matches) == [
        (pos, i)
        for pos in range(len(text))
        for i, pattern in patterns
        if text.startswith(pattern, pos)
    ]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 300])
def test_contamination_matches_brute_force_regardless_of_block_size(spark, block_bytes):
    rows = find_contamination(
        make_documents_df(spark, DOCUMENT_ROWS),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        block_bytes=block_bytes,
    ).collect()
    actual = [
        (
            *row[:3],
            tuple(pos for span in row.spans for pos in range(*span)),
            tuple(row.item_ids),
        )
        for row in rows
    ]
    assert Counter(actual) == Counter(
        find_contamination_brute_force(*row) for row in DOCUMENT_ROWS
    )
    first_doc = next(row for row in rows if row.doc_id == 1)
    assert (list(map(tuple, first_doc.spans)), first_doc.item_ids) == (
        [(7, 17), (24, 36)],
        ["10", "2"],
    )


def test_benchmark_is_read_and_indexed_only_on_executors(spark, monkeypatch):
    original_init = PatternSet.__init__

    def executor_only_init(*args):
        if TaskContext.get() is None:
            raise AssertionError("This belongs in a task.")
        original_init(*args)

    docs_df = make_documents_df(spark, DOCUMENT_ROWS[:6])
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS).repartition(3)
    monkeypatch.setattr(PatternSet, "__init__", executor_only_init)
    monkeypatch.setattr(
        type(benchmark_df),
        "toLocalIterator",
        lambda _: pytest.fail("The items left the tasks."),
    )
    assert (
        sorted(
            collect_filtered_documents(
                drop_contaminated(docs_df, benchmark_df, block_bytes=300)
            )
        )
        == DOCUMENT_ROWS[1:3]
    )


def test_supports_scratch_directory_on_hadoop_filesystem(spark, tmp_path, monkeypatch):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tables.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        "darlake.llm.decontamination.scratch_folder",
        lambda _: "viewfs://tables/shared/blocks",
    )
    clean_docs = collect_filtered_documents(
        drop_contaminated(
            make_documents_df(spark, DOCUMENT_ROWS[:6]),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
        )
    )
    assert sorted(clean_docs) == DOCUMENT_ROWS[1:3] and (tmp_path / "blocks").exists()


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark):
    clean_docs = collect_filtered_documents(
        drop_contaminated(
            make_documents_df(spark, DOCUMENT_ROWS),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
        )
    )
    assert Counter(clean_docs) == Counter(
        row for row in DOCUMENT_ROWS if row[0] not in (1, 4, 5, 6, 9010)
    )


def test_empty_tables(spark):
    assert drop_contaminated(
        make_documents_df(spark, DOCUMENT_ROWS), make_benchmark_df(spark, [])
    ).count() == len(DOCUMENT_ROWS)
    assert not find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).collect()


def test_job_matches_reference_sql(spark, tiny_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{tiny_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(jobs_sql.BENCHMARK_CONTAMINATION).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.benchmark_contamination(spark, tiny_dir).collect(), expected)
