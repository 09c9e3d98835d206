import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from darlake.llm import jobs, tokens
from darlake.llm.bin_search import (
    best_fit_decreasing,
    improve_packing,
    bin_count_lower_bound,
)
from darlake.llm.packing import assemble_sequences, pack_documents
from darlake.llm.token_counts import count_tokens
from darlake.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import make_documents_df, make_edge_case_documents, generate_text

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u0301▁Σİ日😀àa1.,'",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
    "</s>",
]


@cache
def library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    return Encoder(Vocabulary.load(name))


def encode_texts(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(name, texts):
    assert encode_texts(encoder(name), texts) == [
        library(name)(text or "") for text in texts
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encoder_splits_long_texts_and_clears_cache_when_full(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100)
    for text in (generate_text(1, 3000), generate_text(2, 3000)):
        assert encode_texts(encoder(name), [text]) == [library(name)(text)]
    assert 2000 < len(encoder(name)._known) <= 3000


def test_encodes_whole_text_when_tokenizer_does_not_support_splitting():
    tokenizer = Tokenizer.from_buffer(Vocabulary.load("byte_bpe_50k.json").content)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    whole_text_encoder = Encoder(Vocabulary(tokenizer.to_str().encode(), is_json=True))
    assert encode_texts(whole_text_encoder, ["one\ntwo three"]) == [
        tokenizer.encode("one\ntwo three").ids
    ]


def test_count_tokens_handles_edge_case_documents(spark):
    name = jobs.COUNTING_VOCABULARY
    rows = make_edge_case_documents()
    expected = [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in rows
    ]
    assert Counter(
        count_tokens(make_documents_df(spark, rows), Vocabulary.load(name)).collect()
    ) == Counter(expected)


def test_token_counts_job_matches_reference_tokenizer(spark, tiny_dir):
    documents = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    counts = {
        row["doc_id"]: len(library(jobs.COUNTING_VOCABULARY)(row["text"]))
        for row in documents
    }
    actual = {
        row.doc_id: (row.n_tokens, row.over_limit)
        for row in jobs.token_counts(spark, tiny_dir).collect()
    }
    assert actual == {doc_id: (count, count > 2048) for doc_id, count in counts.items()}


def test_improve_packing_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 3, 3] * 60, 10)
    assert (len(initial_bins), len(improve_packing(initial_bins, 10))) == (70, 60)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_improve_packing_preserves_items_and_is_no_worse_than_best_fit(sizes):
    initial_loads = [sum(items) for items in best_fit_decreasing(sizes, 30)]
    bins = improve_packing(best_fit_decreasing(sizes, 30), 30)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= 30 for items in bins) and bin_count_lower_bound(
        sizes, 30
    ) <= len(bins) <= len(initial_loads)
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        load**2 for load in initial_loads
    )


def test_documents_round_trip_through_packed_sequences(spark):
    name, capacity = jobs.PACKING_VOCABULARY, 64
    rows = [
        (1, " a" * 63),
        (2, " a" * 64),
        *((10 + n, generate_text(n, n % 25)) for n in range(300)),
        *make_edge_case_documents(),
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        Vocabulary.load(name),
        2,
        capacity,
        True,
        pieces_per_group=1000,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = [*library(name)(text or ""), 2]
        for piece_index, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(0, end - capacity)
            expected[doc_id, piece_index, start, tuple(ids[start:end])] += 1
    actual, lengths = Counter(), defaultdict(list)
    for row in packed_df.orderBy("offset").collect():
        ids = sequences[row.sequence_id].ids[row.offset : row.offset + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        actual[row.doc_id, row.piece, row.start, tuple(ids)] += 1
        lengths[row.sequence_id].append(row.length)
    assert actual == expected
    for sequence_id, sequence in sequences.items():
        assert [0, *accumulate(lengths[sequence_id])] == [
            *sequence.offsets,
            len(sequence.ids),
        ]
        assert len(sequence.ids) <= capacity
    assert (
        len(sequences)
        <= bin_count_lower_bound(
            [size for sizes in lengths.values() for size in sizes], capacity
        )
        + 5
    )


def test_packing_does_not_depend_on_row_order(spark):
    rows = [(i, generate_text(i, 40 + i % 7)) for i in range(100)]
    forward_result, reversed_result = (
        sorted(jobs.pack_for_training(make_documents_df(spark, input_rows)).collect())
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_empty_input_returns_no_rows(spark):
    assert not count_tokens(
        make_documents_df(spark, []), Vocabulary.load(jobs.COUNTING_VOCABULARY)
    ).collect()
    assert not jobs.pack_for_training(make_documents_df(spark, [])).collect()
