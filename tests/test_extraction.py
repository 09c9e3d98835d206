"""Tests for extracting listings and links from stored pages. All pages are synthetic, some deliberately malformed."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from darlake.functions.listing import parse_surface
from darlake.layouts import LAYOUT_A, LAYOUT_B
from darlake.operators import extraction
from darlake.plans import pages
from darlake.session import create_local_dataframe
from tests.brute_force import AdPage, extract_ad_links
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_records,
    read_sample_records,
    table,
)


@pytest.fixture(scope="module")
def ads(data_dir):
    return {
        page["page_id"]: AdPage(page)
        for page in read_sample_records(data_dir, "detail_pages")
    }


def make_detail_pages_df(spark, *html_docs, source="portal_a"):
    fetch = {
        "url": "https://portal.example/fr/villa-1.htm",
        "source": source,
        "fetched_at": datetime(2024, 6, 1, 23),
    }
    rows = (
        {**fetch, "page_id": page_id, "html": html}
        for page_id, html in enumerate(html_docs)
    )
    return table(spark, "detail_pages", rows)


def run_extraction(spark, *html_docs, source="portal_a"):
    return collect_records(
        extraction.extract_listings(
            make_detail_pages_df(spark, *html_docs, source=source)
        ),
        "page_id",
    )


def evaluate_expression(spark, build_expr, texts):
    df = create_local_dataframe(
        spark, ({"text": text} for text in texts), {"text": "string"}
    )
    return [row[0] for row in df.select(build_expr(F.col("text"))).collect()]


def make_jsonld_html(*blocks):
    texts = (block if isinstance(block, str) else json.dumps(block) for block in blocks)
    return (
        "".join(f'<script type="application/ld+json">{text}</script>' for text in texts)
        + "<h1>T</h1>"
    )


def make_portal_a_attribute_html(value, label):
    return f'<div class="sc-cd1c365e-1"><div class="sc-cd1c365e-2"><span>{value}</span><span>{label}</span></div></div>'


@pytest.mark.parametrize(
    ("job", "is_a"),
    [(pages.extract_listings_a, True), (pages.extract_listings_b, False)],
)
def test_listings_match_brute_force(spark, data_dir, ads, job, is_a):
    expected = filter(None, (ad.listing() for ad in ads.values() if ad.is_a == is_a))
    assert_same_rows(job(spark, data_dir).collect(), expected)


def test_prices_match_brute_force(spark, data_dir, ads):
    portal_a_ads = {page_id: ad for page_id, ad in ads.items() if ad.is_a}
    expected_jsonld = [
        (page_id, len(ad.blocks), ad.jsonld_price())
        for page_id, ad in portal_a_ads.items()
    ]
    assert_same_rows(pages.jsonld_prices(spark, data_dir).collect(), expected_jsonld)
    assert_same_rows(
        pages.price_cascade(spark, data_dir).collect(),
        [(page_id, *ad.price()) for page_id, ad in portal_a_ads.items()],
    )


def test_cities_attributes_and_keywords_match_brute_force(spark, data_dir, ads):
    cities = [(page_id, ad.page["source"], *ad.place()) for page_id, ad in ads.items()]
    attributes = [
        (page_id, *pair)
        for page_id, ad in ads.items()
        for pair in ad.attributes().items()
    ]
    keywords = [(page_id, *ad.keywords().values()) for page_id, ad in ads.items()]
    assert_same_rows(pages.page_cities(spark, data_dir).collect(), cities)
    assert_same_rows(pages.page_attributes(spark, data_dir).collect(), attributes)
    assert_same_rows(pages.page_keywords(spark, data_dir).collect(), keywords)


def test_links_match_brute_force(spark, data_dir):
    expected = [
        (page["fetch_id"], position, link, page["source"], page["page_num"])
        for page in read_sample_records(data_dir, "result_pages")
        for position, link in enumerate(extract_ad_links(page), start=1)
    ]
    assert_same_rows(pages.harvest_links(spark, data_dir).collect(), expected)


def test_links_are_resolved_filtered_and_deduplicated(spark):
    html = """<a href="../fr/appartement_1?a=1&amp;b=2#plan">x</a><a>no target</a><a href>empty</a>
        <!-- <a href="/fr/appartement_2"> --><script>'<a href="/fr/appartement_3">'</script>
        <a href="https://ads.example/fr/appartement_4"></a><a href="http://[/fr/appartement_5"></a>
        <A HREF='/fr/appartement_6'></A><a href="//www.portal-a.example/fr/appartement_6"></a>"""
    fetch = {"url": "https://www.portal-a.example/fr/recherche?o=1", "html": html}
    df = table(
        spark,
        "result_pages",
        [{**fetch, "source": "portal_a"}, {**fetch, "source": "elsewhere"}],
    )
    (page,) = extraction.with_ad_links(df).collect()
    assert [link.rpartition("/fr/")[2] for link in page.links] == [
        "appartement_1?a=1&b=2#plan",
        "appartement_6",
    ]


def test_price_parsing_is_portal_specific(spark):
    expected = {
        "1 400\xa0000 DH": (1_400_000, 1_400_000),
        "1\u202f400\u202f000 DH": (1_400_000, None),
        "850,000 MAD": (850_000, None),
        "9 999 DH": (None, 9_999),
        "10 000 DH": (10_000, 10_000),
        "950.000 DH": (None, 950),
        "1.400.000 DH": (None, None),
        "1 250 000,50 DH": (125_000_050, 125_000_050),
        "1e6": (None, None),
        "Prix à consulter": (None, None),
        "": (None, None),
    }

    def parse_with_both_layouts(text):
        return F.array(
            extraction.parse_price(text, LAYOUT_A),
            extraction.parse_price(text, LAYOUT_B),
        )

    assert list(
        map(tuple, evaluate_expression(spark, parse_with_both_layouts, expected))
    ) == list(expected.values())


def test_parse_surface_truncates_decimals_and_rejects_other_formats(spark):
    texts = ["85.9 m²", "1 200 m²", "85,5 m²", "85 m2", "85\n", None]
    assert evaluate_expression(spark, parse_surface, texts) == [
        85,
        1200,
        None,
        None,
        None,
        None,
    ]


def test_city_parsing_is_portal_specific(spark):
    texts = ["Maarif, Grand Casablanca", "Agdal à Rabat", "Agdal, ", None]
    cities_a, cities_b = (
        evaluate_expression(spark, lambda t: extraction.parse_city(t, layout), texts)
        for layout in (LAYOUT_A, LAYOUT_B)
    )
    assert cities_a == ["Casablanca", "Agdal à Rabat", None, None]
    assert cities_b == ["Grand Casablanca", "Rabat", None, None]


def test_price_extraction_handles_varied_and_malformed_jsonld(spark):
    valid_block = {"price": 700_000}
    cases = [
        (make_jsonld_html({"offers": {"price": 0, "lowPrice": 900_000}}), 900_000),
        (make_jsonld_html({"offers": {"price": 500, "lowPrice": 900_000}}), None),
        (make_jsonld_html({"offers": {"price": "0", "lowPrice": 900_000}}), None),
        (
            make_jsonld_html(
                {"offers": {"price": "", "lowPrice": None}, "price": "1 200 000 DH"}
            ),
            1_200_000,
        ),
        (make_jsonld_html('{"price": 1.25e7}'), 12_500_000),
        (make_jsonld_html([{"price": 1}, valid_block]), 700_000),
        (make_jsonld_html(["text", valid_block]), None),
        (make_jsonld_html([None, valid_block]), None),
        (make_jsonld_html([{"offers": None}, valid_block]), None),
        (
            make_jsonld_html({"offers": [valid_block], "price": 800_000}, valid_block),
            700_000,
        ),
        (
            make_jsonld_html(
                '{"price": 800000',
                '{"price": 800000}}',
                '{"price": 800000};',
                "",
                valid_block,
            ),
            700_000,
        ),
    ]
    assert [
        row["prix"] for row in run_extraction(spark, *(html for html, _ in cases))
    ] == [price for _, price in cases]


def test_price_strategies_fall_back_in_priority_order(spark):
    panel = '<div class="panel-body"><b><span>600 000 DH</span></b></div>'
    og_title = '<meta property="og:title" content="Appartement F3 850&nbsp;000 DH">'
    free_text = "<title>99 000 DH</title><p>12 000 DH/m²</p><p><i></i>30 000 DH</p><p>250 DH</p><p>400 000 DH</p>"
    html_docs = [
        make_jsonld_html({"price": 700_000}) + panel,
        panel + og_title,
        og_title + free_text,
        free_text,
        "<h1>T</h1>",
        None,
    ]
    priced_df = extraction.with_price(
        extraction.extract_page_texts(
            make_detail_pages_df(spark, *html_docs), extraction.PRICE_TEXTS
        )
    )
    assert [
        (row["strategy"], row["prix"]) for row in collect_records(priced_df, "page_id")
    ] == [
        ("jsonld", 700_000),
        ("panel", 600_000),
        ("og_title", 3_850_000),
        ("text", 400_000),
        (None, None),
        (None, None),
    ]


def test_city_falls_back_to_jsonld_for_missing_but_not_blank_location(spark):
    block = make_jsonld_html(
        [
            {"address": {"addressLocality": ""}},
            {"address": {"addressLocality": "Agdal, Rabat"}},
        ]
    )
    rows = run_extraction(spark, block, block + '<span class="sc-16573058-17"> </span>')
    assert [row["ville"] for row in rows] == ["Rabat", None]


def test_duplicate_label_keeps_last_value_and_invalid_total_surface_has_no_fallback(
    spark,
):
    attrs_html = (
        make_portal_a_attribute_html("2", "Chambres")
        + make_portal_a_attribute_html("80 m²", "Surface habitable")
        + make_portal_a_attribute_html("3", "Chambres")
    )
    rows = run_extraction(
        spark,
        "<h1>T</h1>" + attrs_html,
        "<h1>T</h1>"
        + attrs_html
        + make_portal_a_attribute_html("à mesurer", "Surface totale"),
    )
    assert [(row["nb_chambres"], row["surface_m2"]) for row in rows] == [
        ("3", 80),
        ("3", None),
    ]


def test_keywords_are_matched_against_untruncated_description(spark):
    (row,) = run_extraction(
        spark,
        f'<h1>Au village</h1><div class="sc-9bb253d7-0">{"🏡" * 600} sans ASCENSEUR</div>jardin',
    )
    assert row["description"] == "🏡" * 500
    assert (row["type_bien"], row["ascenseur"], row["jardin"]) == ("Villa", 1, 0)


def test_handles_malformed_and_deeply_nested_html(spark):
    nested = "<div>" * 3000 + "fond" + "</div>" * 3000
    rows = run_extraction(
        spark,
        "<![weird]><h1 class=searchTitle> Riad\n\t<b>&eacute;légant</b><br>neuf </h1></span>",
        '<h3 class="orangeTit">5 DH</h3><div class="blockProp"><p>Premier<p>Second</div>',
        f'<h1 class="searchTitle">{nested}',
        "<!-- <h1>Retirée</h1> --><script>'<h1>'</script>",
        "",
        None,
        source="portal_b",
    )
    assert [(row["titre"], row["prix"], row["description"]) for row in rows] == [
        ("Riad élégant\nneuf", None, None),
        (None, 5, "Premier"),
        ("fond", None, None),
    ]


def test_duplicate_json_key_keeps_last_value_in_new_session(spark):
    block = '{"name":"a","name":"b","offers":{"price":5,"price":900000},"address":{"addressLocality":"Rabat"}}'
    (row,) = run_extraction(spark.newSession(), make_jsonld_html(block))
    assert (row["prix"], row["ville"]) == (900_000, "Rabat")


def test_free_text_price_search_covers_entire_body_and_ignores_head(spark):
    body = "<h1>Villa</h1><p>900 000 DH</p></body>"
    head = "<head><noscript>50 000 DH</noscript></head>"
    rows = run_extraction(
        spark, f"<body><svg><title/></svg>{body}", f"{head}<body>{body}"
    )
    assert [(row["titre"], row["prix"]) for row in rows] == [("Villa", 900_000)] * 2


def test_preserves_query_parameters_resembling_html_entities(spark):
    html = '<a href="/fr/appartement_1?a=1&region=3&currency=MAD&copy=2&amp;q=&eacute;&#38;x">'
    fetch = {"url": "https://www.portal-a.example/", "html": html, "source": "portal_a"}
    (page,) = extraction.with_ad_links(table(spark, "result_pages", [fetch])).collect()
    assert page.links == [
        "https://www.portal-a.example/fr/appartement_1?a=1&region=3&currency=MAD&copy=2&q=é&x"
    ]


def test_extraction_parses_each_page_once_and_does_not_shuffle(spark):
    plan = get_executed_plan(
        extraction.extract_listings(make_detail_pages_df(spark, "<h1>T</h1>"))
    )
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan
