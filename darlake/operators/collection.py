"""Collection rounds over stored pages.

A round starts at a source's cursor and collects listings from consecutive result pages until it
reaches its quota. The rest of that page is skipped, and the next round starts on the following page.
Pagination stops at the first page that is missing or has no links.
"""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darlake.functions.jsonld import allow_repeated_keys, parse_documents
from darlake.functions.predicates import (
    MAX_PUSHDOWN_VALUES,
    isin_pushdown,
    all_not_null,
)
from darlake.layouts import LAYOUTS
from darlake.operators.extraction import explode_links, extract_listings, with_ad_links
from darlake.operators.joins import is_broadcastable, lookup_join
from darlake.operators.ordering import keep_first
from darlake.schema import LISTING_SCHEMA
from darlake.session import materialize, ensure_parallelism

QUOTA = 20
FIRST_PAGE = 1

# Maximum number of pages, or blocks of pages, aggregated into one row by the parallel prefix sum.
BLOCK_SIZE = 256

# Page number by source, with at most one entry per layout.
PageBySource = Mapping[str, int]


def get_start_pages(cursors: DataFrame) -> dict[str, int]:
    """Return the saved start page for each known source, or the first page if its cursor is corrupt."""
    allow_repeated_keys(cursors.sparkSession)
    saved_page = F.try_variant_get(
        F.get(parse_documents(F.array("state_json")), 0), "$.last_page", "variant"
    )
    page = F.when(
        F.schema_of_variant(saved_page) == "BIGINT", saved_page.cast("bigint")
    ).otherwise(FIRST_PAGE)
    known_cursors = cursors.filter(
        F.col("source").isin(*(layout.source for layout in LAYOUTS))
    )
    return dict(known_cursors.groupBy("source").agg(F.max(page)).collect())


def advance_cursors(cursors: DataFrame, visited_pages: DataFrame) -> DataFrame:
    """Advance each cursor past its last visited page. Sources with no visited pages keep their state."""
    state = F.to_json(F.struct((F.max("page_num") + 1).alias("last_page")))
    updates = visited_pages.groupBy("source").agg(state.alias("moved"))
    return cursors.join(updates, "source", "left").select(
        "source", F.coalesce("moved", "state_json").alias("state_json")
    )


def walk_to_end(
    result_pages: DataFrame,
    detail_pages: DataFrame,
    starts: PageBySource,
    quota: int = QUOTA,
) -> DataFrame:
    """Return every page visited by successive collection rounds.

    Each row has ``source``, ``page_num``, ``round_no``, the ``listings`` collected from the page, the
    number collected earlier in the round (``in_hand``) and the number over quota (``nb_skipped``).
    """
    pages, ends = _find_reachable_pages(result_pages, starts)
    page_listings = materialize(_listings_per_page(pages, detail_pages))
    start = F.coalesce(
        *(F.when(F.col("source") == source, page) for source, page in starts.items()),
        F.lit(0)
    )
    position = F.col("page_num") - start
    page_sizes = page_listings.select(
        "source", position.alias("position"), F.size("listings").alias("offered")
    )
    max_pages = max((ends[source] - starts[source] for source in ends), default=0)
    offsets = count_collected_before_page(page_sizes, max_pages, quota)
    round_offset = (F.col("taken_before") % quota).cast("int")
    return (
        page_listings.withColumn("position", position)
        .join(offsets, ["source", "position"])
        .select(
            "source",
            "page_num",
            (F.floor(F.col("taken_before") / quota) + 1).alias("round_no"),
            round_offset.alias("in_hand"),
            F.slice("listings", 1, quota - round_offset).alias("listings"),
            F.greatest(F.size("listings") + round_offset - quota, F.lit(0)).alias(
                "nb_skipped"
            ),
        )
    )


def walk_one_round(
    result_pages: DataFrame,
    detail_pages: DataFrame,
    starts: PageBySource,
    quota: int = QUOTA,
) -> DataFrame:
    """Return the pages visited by the next round, with the same schema as ``walk_to_end``.

    Only pages within a lookahead of the cursors are parsed. The lookahead grows until it truncates no round.
    """
    lookahead = quota
    while True:
        in_range = _page_bound_predicate(
            operator.lt, {source: page + lookahead for source, page in starts.items()}
        )
        candidate_pages = walk_to_end(
            result_pages.filter(in_range), detail_pages, starts, quota
        )
        visited_pages = materialize(candidate_pages.filter(F.col("round_no") == 1))
        rounds = summarize_rounds(visited_pages)
        reached_limit = F.col("next_page") - F.col("first_page") == lookahead
        if rounds.filter(reached_limit & (F.col("nb_annonces") < quota)).isEmpty():
            return visited_pages
        lookahead *= 16


def filter_pages_by_id(detail_pages: DataFrame, page_ids: list[int]) -> DataFrame:
    """Filter to a small set of page IDs, using predicate pushdown to skip the HTML of other pages."""
    page_id = F.col("page_id")
    return detail_pages.filter(
        isin_pushdown(page_id, page_ids)
        if len(page_ids) <= MAX_PUSHDOWN_VALUES
        else page_id.isin(page_ids)
    )


def summarize_rounds(visited_pages: DataFrame) -> DataFrame:
    """Return the first page, next cursor and collected, skipped and priced counts per source and round."""
    priced_count = F.size(
        F.filter("listings", lambda listing: listing["prix"].isNotNull())
    )
    return visited_pages.groupBy("source", "round_no").agg(
        F.min("page_num").alias("first_page"),
        (F.max("page_num") + 1).alias("next_page"),
        F.sum(F.size("listings")).cast("int").alias("nb_annonces"),
        F.sum("nb_skipped").cast("int").alias("nb_skipped"),
        F.sum(priced_count).cast("int").alias("avec_prix"),
    )


def get_collected_listings(visited_pages: DataFrame) -> DataFrame:
    """Return one row per collected listing, with a 1-based ``listing_no`` within its source and round."""
    exploded = visited_pages.select(
        "round_no",
        "page_num",
        "in_hand",
        F.posexplode("listings").alias("place", "listing"),
    )
    listing_no = F.col("in_hand") + F.col("place") + 1
    return exploded.select(
        "round_no", "page_num", listing_no.alias("listing_no"), "listing.*"
    )


def count_collected_before_page(
    page_sizes: DataFrame, max_pages: int, quota: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count the listings collected across all rounds before each page, using a parallel prefix sum.

    ``page_sizes`` has ``source``, a ``position`` below ``max_pages`` and a listing count (``offered``).
    The number collected from a page depends only on how much of the quota is already used, so each
    page is a lookup table of ``quota`` possible increments. These tables compose: each block of pages
    is reduced to one table, level by level, and the running totals are then propagated back down.
    """
    round_offsets = F.sequence(F.lit(0).cast("bigint"), F.lit(quota - 1).cast("bigint"))

    def apply_step(total: Column, step: Column) -> Column:
        return total + step["gains"][total % quota]

    def compute_prefix_sums(steps: DataFrame, length: int) -> DataFrame:
        blocks = steps.groupBy(
            "source", F.floor(F.col("position") / block_size).alias("position")
        ).agg(
            F.sort_array(F.collect_list(F.struct("position", "gains"))).alias("steps")
        )
        if length <= block_size:
            blocks_with_offsets = blocks.withColumn(
                "taken_before", F.lit(0).cast("bigint")
            )
        else:
            increments = F.transform(
                round_offsets,
                lambda offset: F.aggregate("steps", offset, apply_step) - offset,
            )
            block_offsets = compute_prefix_sums(
                blocks.select("source", "position", increments.alias("gains")),
                -(-length // block_size),
            )
            blocks_with_offsets = blocks.join(block_offsets, ["source", "position"])
        totals = F.aggregate(
            "steps",
            F.array("taken_before").cast("array<bigint>"),
            lambda acc, step: F.array_append(
                acc, apply_step(F.element_at(acc, -1), step)
            ),
        )
        pairs = F.arrays_zip(
            F.col("steps.position").alias("position"), totals.alias("taken_before")
        )
        return blocks_with_offsets.select("source", F.inline(pairs)).filter(
            all_not_null("position")
        )

    page_increments = F.transform(
        round_offsets, lambda offset: F.least(F.col("offered"), quota - offset)
    )
    return compute_prefix_sums(
        page_sizes.select("source", "position", page_increments.alias("gains")),
        max_pages,
    )


def _page_bound_predicate(
    compare: Callable[[Column, int], Column], bounds: PageBySource
) -> Column:
    """Build a predicate that compares ``page_num`` with its source's bound and supports Parquet pushdown."""
    predicates = (
        (F.col("source") == source) & compare(F.col("page_num"), bound)
        for source, bound in bounds.items()
    )
    return reduce(operator.or_, predicates, F.lit(False))


def _find_reachable_pages(
    result_pages: DataFrame, starts: PageBySource
) -> tuple[DataFrame, dict[str, int]]:
    """Return the consecutive pages with links starting at each cursor, and each source's exclusive end page."""
    remaining = result_pages.filter(_page_bound_predicate(operator.ge, starts))
    latest = keep_first(
        remaining, ["source", "page_num"], [F.desc("fetched_at"), F.desc("fetch_id")]
    )
    parsed = materialize(
        with_ad_links(latest.select("source", "page_num", "url", "html")).drop("url")
    )
    pages_with_links = parsed.filter(F.size("links") > 0)

    # Gap detection: each page emits its own number and the next. A number emitted only as "next" is a gap.
    page = F.col("page_num")
    candidates = pages_with_links.select(
        "source", F.posexplode(F.array(page, page + 1)).alias("is_next", "page_num")
    )
    gap_flags = candidates.groupBy("source", page).agg(
        F.min("is_next").alias("is_next")
    )
    page_ranges = (
        gap_flags.groupBy("source")
        .agg(F.min(page), F.min(F.when(F.col("is_next") == 1, page)))
        .collect()
    )
    ends = {
        source: end for source, first, end in page_ranges if first == starts[source]
    }
    return pages_with_links.filter(_page_bound_predicate(operator.lt, ends)), ends


def _listings_per_page(pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Return each page's listings in link order, using the latest fetch of each ad."""
    ad_keys = ["source", "url"]
    latest_first = [F.desc("fetched_at"), F.desc("page_id")]
    links = explode_links(pages).withColumnRenamed("link", "url")
    can_broadcast_links = is_broadcastable(links)
    fetches = detail_pages.select(*ad_keys, "fetched_at", "page_id")
    linked_ads = links.select(*ad_keys).distinct()
    if can_broadcast_links:
        linked_fetches = lookup_join(
            fetches, linked_ads, ad_keys, "left_semi", known_small=True
        )
        latest = keep_first(linked_fetches, ad_keys, latest_first).select("page_id")
        listings = extract_listings(
            ensure_parallelism(
                filter_pages_by_id(
                    detail_pages, [page_id for (page_id,) in latest.collect()]
                )
            )
        )
    else:
        # Deduplicating to one fetch per ad rules out join skew, so no hot key detection pass is needed.
        latest = (
            keep_first(fetches, ad_keys, latest_first)
            .join(linked_ads, ad_keys)
            .select("page_id")
        )
        # Reading the unlinked pages too is cheaper than shuffling every page's HTML to filter them out.
        listings = extract_listings(ensure_parallelism(detail_pages)).join(
            latest, "page_id", "left_semi"
        )
    listings = materialize(listings.select(*LISTING_SCHEMA))
    matched_listing = F.when(
        F.col("date_scraping").isNotNull(),
        F.struct("link_no", F.struct(*LISTING_SCHEMA).alias("listing")),
    )
    return (
        lookup_join(links, listings, ad_keys, "left")
        .groupBy("source", "page_num")
        .agg(F.sort_array(F.collect_list(matched_listing))["listing"].alias("listings"))
    )
