"""Extract listings and links from stored pages without a shuffle, in batch or streaming mode.

``sources.markup`` extracts the text fields of a page. Each ``with_*`` step then derives columns from
the fields in its matching ``*_TEXTS`` constant, selecting the layout by the row's source.
"""

import operator
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darlake.functions import jsonld
from darlake.functions.arrays import first_non_null, first_value_per_key
from darlake.functions.listing import (
    flags_from_keywords,
    parse_surface,
    type_from_keywords,
)
from darlake.functions.numbers import parse_decimal
from darlake.functions.predicates import all_not_null
from darlake.functions.text import empty_to_null, first_word, remove, strip
from darlake.layouts import LAYOUTS, Layout
from darlake.schema import PAGE_LISTING_SCHEMA
from darlake.sources.markup import Field, Selector, Page, select_fields

Layouts = Sequence[Layout]

# Maximum stored lengths of a listing's ID and description. Keywords are matched before truncation.
ID_LENGTH = 50
DESCRIPTION_LENGTH = 500
# Free text of this length or more is treated as a sentence and excluded from price candidates.
PRICE_TAG_LENGTH = 30

PRICE_TEXTS = ("jsonld_blocks", "price_headings", "price_panels", "og_titles", "leaves")
CITY_TEXTS = ("locations", "jsonld_blocks")
ATTRIBUTE_TEXTS = ("chips", "pair_labels", "pair_values")
KEYWORD_TEXTS = ("titles", "descriptions", *ATTRIBUTE_TEXTS)


def extract_page_texts(
    pages: DataFrame, names: Sequence[str], layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Extract the named text fields from every page whose source matches one of the layouts."""
    jsonld.allow_repeated_keys(pages.sparkSession)
    return select_fields(
        pages,
        {layout.source: layout.fields for layout in layouts},
        list(dict.fromkeys(names)),
    )


def parse_price(text: Column, layout: Layout) -> Column:
    """Parse a displayed price such as ``1 400 000 DH``; null if invalid or below the layout's price floor."""
    amount = parse_decimal(remove(text, *layout.price_noise))
    return F.when(amount >= layout.price_floor, amount)


def parse_city(location: Column, layout: Layout) -> Column:
    """Extract the city from a location such as ``district, city``."""
    suffixes = (
        F.when(location.contains(sep), F.substring_index(location, sep, -1))
        for sep in layout.city_separators
    )
    return empty_to_null(
        strip(remove(F.coalesce(*suffixes, location), *layout.city_noise))
    )


def jsonld_price(layout: Layout) -> Column:
    """Return the first valid price in ``jsonld_blocks``."""
    return first_non_null(
        F.transform(
            jsonld.extract_price_texts(F.col("jsonld_blocks")),
            lambda text: parse_price(text, layout),
        )
    )


def with_price(texts: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Add ``prix`` and ``strategy`` from the highest-priority extraction strategy that yields a valid price."""

    def is_price_tag(text: Column) -> Column:
        return (
            (F.length(text) < PRICE_TAG_LENGTH)
            & text.contains("DH")
            & ~text.contains("DH/")
        )

    def extract_amount(title: Column) -> Column:
        return F.regexp_extract(title, r"(?U)(?<![\d\s])[\d\s]++(?=DH)", 0)

    strategies = {
        "jsonld": ("jsonld_blocks", jsonld.extract_price_texts(F.col("jsonld_blocks"))),
        "heading": ("price_headings", F.col("price_headings")),
        "panel": ("price_panels", F.col("price_panels")),
        "og_title": ("og_titles", F.transform("og_titles", extract_amount)),
        "text": ("leaves", F.filter("leaves", is_price_tag)),
    }

    def select_price(layout: Layout) -> Column:
        def apply_strategy(strategy: str, candidates: Column) -> Column:
            prices = F.array_compact(
                F.transform(candidates, lambda text: parse_price(text, layout))
            )
            strategy_column = F.lit(strategy).alias("strategy")
            return F.get(
                F.transform(
                    prices, lambda price: F.struct(price.alias("prix"), strategy_column)
                ),
                0,
            )

        return F.coalesce(
            *(
                apply_strategy(name, candidates)
                for name, (field, candidates) in strategies.items()
                if field in layout.fields
            )
        )

    return (
        texts.withColumn("offer", _dispatch_by_layout(layouts, select_price))
        .select("*", "offer.*")
        .drop("offer")
    )


def with_city(texts: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Add ``location`` and ``ville``. Fall back to JSON-LD if the location is missing, but not if it is empty."""
    location = F.coalesce(
        F.get("locations", 0), jsonld.extract_locality(F.col("jsonld_blocks"))
    )
    location_df = texts.withColumn("location", empty_to_null(location))
    return location_df.withColumn(
        "ville", _dispatch_by_layout(layouts, partial(parse_city, F.col("location")))
    )


def with_attributes(texts: DataFrame) -> DataFrame:
    """Add the ``attributes`` map. Duplicate labels keep their last value, and label-value pairs override chips."""
    entries = F.concat(
        F.transform("chips", _parse_chip),
        F.zip_with("pair_labels", "pair_values", _attribute_entry),
    )
    valid_entries = F.filter(
        entries, lambda entry: entry["label"].isNotNull() & entry["value"].isNotNull()
    )
    return (
        texts.withColumn("entries", F.reverse(valid_entries))
        .withColumn(
            "attributes",
            first_value_per_key(F.col("entries.label"), F.col("entries.value")),
        )
        .drop("entries")
    )


def with_keywords(texts: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Add ``attributes``, then derive ``type_bien`` and the amenity flags from keywords in the ad's own text."""
    title = F.get("titles", 0)
    description = first_non_null(F.col("descriptions"))
    type_hint = _dispatch_by_layout(
        layouts,
        lambda layout: (
            _get_attribute(layout.type_label) if layout.type_label else description
        ),
    )
    text_parts = (
        title,
        description,
        F.map_keys("attributes"),
        F.map_values("attributes"),
    )
    searchable = with_attributes(texts).withColumns(
        {
            "type_text": F.lower(F.concat_ws(" ", title, type_hint)),
            "ad_text": F.lower(F.concat_ws(" ", *text_parts)),
        }
    )
    return searchable.withColumns(
        {
            "type_bien": type_from_keywords(F.col("type_text")),
            **flags_from_keywords(F.col("ad_text")),
        }
    ).drop("type_text", "ad_text")


def extract_listings(pages: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Extract one raw listing, with its ``page_id``, per stored ad page. Skip withdrawn and empty pages."""
    texts = extract_page_texts(
        pages, ("headings", *PRICE_TEXTS, *CITY_TEXTS, *KEYWORD_TEXTS), layouts
    )
    ads = texts.filter(
        F.coalesce(F.get("headings", 0), F.get("price_headings", 0)).isNotNull()
    )

    def lookup_attribute(column: str) -> Column:
        return _dispatch_by_layout(
            layouts,
            lambda layout: F.coalesce(*map(_get_attribute, layout.labels[column])),
        )

    def extract_ad_id(layout: Layout) -> Column:
        return F.substring_index(
            F.substring_index("url", "/", -1), layout.id_terminator, 1
        )

    text_columns = {
        "id_annonce": F.substring(
            _dispatch_by_layout(layouts, extract_ad_id), 1, ID_LENGTH
        ),
        "titre": F.get("titles", 0),
        "description": F.substring(
            first_non_null(F.col("descriptions")), 1, DESCRIPTION_LENGTH
        ),
        **{
            column: lookup_attribute(column)
            for column in ("nb_chambres", "nb_salles_bain", "etage")
        },
    }
    fields = {
        **{name: empty_to_null(text) for name, text in text_columns.items()},
        "surface_m2": parse_surface(lookup_attribute("surface_m2")),
        "date_scraping": F.col("fetched_at").cast("date"),
    }
    derived = (
        ads.transform(with_price, layouts)
        .transform(with_city, layouts)
        .transform(with_keywords, layouts)
    )
    return derived.withColumns(fields).select(*PAGE_LISTING_SCHEMA)


def with_ad_links(result_pages: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Replace ``html`` with ``links``, the page's distinct absolute ad URLs in document order."""
    anchors = {
        "hrefs": Field([Selector("a")], partial(Page.attribute, name="href")),
        "targets": Field([Selector("a")], Page.link_target),
    }
    texts = select_fields(
        result_pages, {layout.source: anchors for layout in layouts}, list(anchors)
    )

    def get_ad_link(href: Column, target: Column) -> Column:
        def is_ad_link(layout: Layout) -> Column:
            return reduce(
                operator.and_,
                map(href.contains, layout.link_markers),
                target.contains(layout.domain),
            )

        return F.when(_dispatch_by_layout(layouts, is_ad_link), target)

    links = F.array_distinct(
        F.array_compact(F.zip_with("hrefs", "targets", get_ad_link))
    )
    return texts.withColumn("links", links).drop(*anchors)


def explode_links(pages_with_links: DataFrame) -> DataFrame:
    """Explode ``links`` into one row per page and ``link``, with a 1-based ``link_no``."""
    # An inner explode would make Spark compute the links a second time to test for emptiness.
    links = pages_with_links.select(
        "*", F.posexplode_outer("links").alias("link_no", "link")
    ).drop("links")
    return links.filter(all_not_null("link")).withColumn(
        "link_no", F.col("link_no") + 1
    )


def _dispatch_by_layout(
    layouts: Layouts, build_expr: Callable[[Layout], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("source") == layout.source, build_expr(layout))
            for layout in layouts
        )
    )


def _get_attribute(label: str) -> Column:
    return F.try_element_at("attributes", F.lit(label))


def _attribute_entry(label: Column, value: Column) -> Column:
    return F.struct(label.alias("label"), value.alias("value"))


def _parse_chip(chip: Column) -> Column:
    """Parse a chip such as ``3 Chambres`` into an attribute using the first matching rule; null if none matches."""
    lower, count = F.lower(chip), first_word(chip)
    return (
        F.when(chip.contains("m²"), _attribute_entry(F.lit("Surface"), chip))
        .when(lower.contains("chambre"), _attribute_entry(F.lit("Chambres"), count))
        .when(
            lower.contains("salle") & lower.contains("bain"),
            _attribute_entry(F.lit("Salles de bain"), count),
        )
        .when(lower.contains("pièce"), _attribute_entry(F.lit("Pièces"), count))
    )
