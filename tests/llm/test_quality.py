import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from darlake.llm import jobs
from darlake.llm.additive_model import BoostingConfig, fit
from darlake.llm.quality import drop_low_quality, fit_quality_model, score_quality
from darlake.llm.quality_features import FEATURES, extract_features
from darlake.session import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    collect_filtered_documents,
    make_edge_case_documents,
    generate_text,
)


def labels(spark, rows):
    schema = {"doc_id": "bigint", "quality": "int"}
    return create_local_dataframe(
        spark, [dict(zip(schema, row)) for row in rows], schema
    )


def test_features_match_hand_computed_values():
    text_features, empty_features, null_features = extract_features(
        pa.array(["Go go go, NOWADAYS!1", "", None])
    )
    expected = {
        "upper_share": 9 / 20,
        "symbol_share": 1 / 20,
        "mean_word_bytes": 3,
        "short_word_share": 4 / 5,
        "distinct_word_share": 3 / 5,
        "top_word_share": 3 / 5,
        "repeated_2gram_share": 1 / 4,
    }
    assert {
        name: text_features[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not empty_features.any() and not null_features.any()


def test_learns_xor_only_with_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    targets = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    main_effects_model, pairwise_model = (
        fit(features[:3000], targets[:3000] * 1.0, BoostingConfig(pairs=num_pairs))
        for num_pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        np.mean((main_effects_model.predict(features[3000:]) > 0.5) == targets[3000:])
        < 0.6
    )
    assert (
        np.mean((pairwise_model.predict(features[3000:]) > 0.5) == targets[3000:]) > 0.9
    )


def test_handles_edge_case_documents_and_labels(spark):
    high_quality = [(i, generate_text(i, 60 + i)) for i in range(60)]
    # Synthetic low-quality documents.
    low_quality = [
        (100 + i, generate_text(i, 60 + i).replace(" ", "$$$ ")) for i in range(40)
    ]
    label_rows = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in high_quality + low_quality
    ]
    label_rows += [(None, 1), (1, None), (2, 1), (777, 0), (9000, 0), (9006, 1)]
    doc_rows = high_quality + low_quality + make_edge_case_documents()
    docs_df = make_documents_df(spark, doc_rows)
    model = fit_quality_model(docs_df, labels(spark, label_rows), training_rows=80)

    scores = score_quality(docs_df, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in doc_rows
    )
    assert (
        all(0 <= row.score <= 1 for row in scores)
        and dict(scores)[9000] == dict(scores)[9001]
    )
    retained_docs = collect_filtered_documents(drop_low_quality(docs_df, model))
    assert len(retained_docs) == sum(row.score >= 0.7 for row in scores)
    assert set(high_quality) <= set(retained_docs) and not set(low_quality) & set(
        retained_docs
    )


def test_empty_tables(spark):
    docs_df = make_documents_df(spark, [(1, "some text")])
    model = fit_quality_model(docs_df, labels(spark, []))
    assert score_quality(docs_df, model).collect() == [(1, 0.5)]
    assert not score_quality(make_documents_df(spark, []), model).collect()


def test_job_meets_holdout_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    scores = {row.doc_id: row for row in jobs.quality_scores(spark, data_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores.items()
    )
    label_rows = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    held_out = [row for row in label_rows if scores[row["doc_id"]].held_out]
    assert (
        np.mean([scores[row["doc_id"]].predicted == row["quality"] for row in held_out])
        >= 0.95
    )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert {
        row.doc_id: row for row in jobs.quality_scores(spark, str(tmp_path)).collect()
    } == scores
