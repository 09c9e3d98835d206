"""Tests for excluding URLs a forest has already been trained on. All listings are synthetic."""

import re

from darlake.models.forest_store import _exclude_seen_urls
from tests.support import column, get_executed_plan, listing, table


def test_seen_urls_are_excluded_by_join_sorted_on_url_hash(spark, as_on_a_cluster):
    urls = [listing(seq)["url"] for seq in (0, 1, 1, 2, 2, 3)] + [None]
    listings_df = table(
        spark, "raw_listings", (listing(seq, url=url) for seq, url in enumerate(urls))
    )
    seen_df = table(
        spark, "raw_listings", ({"url": urls[index]} for index in (1, 2, 5, 6))
    )
    unseen_df = _exclude_seen_urls(
        listings_df.select("url", "ingest_seq"), seen_df.select("url")
    )
    assert unseen_df.columns == ["url", "ingest_seq"] and column(
        unseen_df, "ingest_seq"
    ) == [0, 3, 4, 6]
    assert set(re.findall(r"Sort \[(\w+)", get_executed_plan(unseen_df))) == {
        "url_hash"
    }
