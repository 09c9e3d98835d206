"""Tests for the combined training and scoring job. All listings are synthetic."""

from functools import partial

from darlake.models.forest_store import ForestStore
from darlake.plans import inputs, training
from tests.support import listing, collect_records, write_tables


def test_listings_are_cleaned_once_for_training_and_scoring(
    spark, tmp_path, monkeypatch
):
    raw = [
        *map(listing, range(30)),
        listing(30, prix=None, ville="Ifrane"),
        listing(31, titre=listing(0)["titre"]),
    ]
    clean_calls = []
    clean_listings = inputs.clean_listings
    monkeypatch.setattr(
        inputs,
        "clean_listings",
        lambda df: clean_calls.append(df) or clean_listings(df),
    )
    monkeypatch.setattr(
        training, "ForestStore", partial(ForestStore, epochs=1, depth=1)
    )
    scored = collect_records(
        training.score_new_listings(
            spark, write_tables(spark, tmp_path, raw_listings=raw)
        ),
        "ingest_seq",
    )
    assert len(clean_calls) == 1
    assert [tuple(row.values()) for row in scored] == [
        (row["ingest_seq"], row["url"], row["prix"], row["ville"] == "Rabat", 900_000.0)
        for row in raw[:31]
    ]
