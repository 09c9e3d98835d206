"""Tests that the fast path for simple tags matches the stdlib parser, using synthetic valid and malformed HTML."""

import random
from html.parser import HTMLParser

from darlake.sources.markup import Page

URL = "https://listings.example/"
TAGS = "div DIV p span a br img h1 my-box svg:g body head script Style title textarea noscript".split()
ATTRIBUTES = [
    *(
        ' class="x y"',
        " CLASS='y'",
        " class=x",
        " class",
        ' class=""',
        ' class="&#120;"',
        ' class = "x"',
        " class==x",
    ),
    *(
        " href=/a?b=1&region=2/",
        ' href="a>b<p>"',
        "\n@on.tap='\"'",
        " id=a'b",
        "\u00a0class=x",
        'id="x"',
        ' id="',
    ),
]
TAG_ENDINGS = [">", ">", ">", ">", "/>", " />", " >", "/ >", "\x00>", ""]
NON_TAG_FRAGMENTS = [
    "9 DH",
    " \n",
    "&am",
    "p;",
    "&eacute;",
    "<",
    ">",
    '"',
    "</>",
    "</ p>",
    "<!--",
    "-->",
    "<![x]>",
    "<?x?>",
]


class StdlibParsedPage(Page):
    parse_starttag = HTMLParser.parse_starttag


def snapshot_page(page):
    def snapshot_element(element):
        texts = (
            page.shown_text(element),
            page.leaf_text(element),
            page.source_text(element),
        )
        classes = [page.has_class(element, class_name) for class_name in "xy"]
        attribute_values = [
            page.attribute(element, name) for name in ("class", "href", "id", "@on.tap")
        ]
        return element, texts, classes, attribute_values, page.inside(element, "*")

    return [
        snapshot_element(0),
        *(
            [snapshot_element(element) for element in page.inside(0, tag.lower())]
            for tag in TAGS
        ),
    ]


def generate_markup_fragment(rng):
    tag = rng.choice(TAGS)
    start_tag = f"<{tag}{''.join(rng.choices(ATTRIBUTES, k=rng.randrange(3)))}{rng.choice(TAG_ENDINGS)}"
    return rng.choice(
        [
            start_tag,
            start_tag,
            f"</{tag}{rng.choice(TAG_ENDINGS)}",
            rng.choice(NON_TAG_FRAGMENTS),
        ]
    )


def test_matches_stdlib_parser_on_empty_malformed_and_valid_html():
    rng = random.Random(1)
    for _ in range(5000):
        html = "".join(generate_markup_fragment(rng) for _ in range(rng.randrange(15)))
        assert snapshot_page(Page(html, URL)) == snapshot_page(
            StdlibParsedPage(html, URL)
        ), html


def test_only_scripts_and_irregular_tags_fall_back_to_stdlib_parser(monkeypatch):
    fallback_offsets = []
    original_parse = HTMLParser.parse_starttag
    monkeypatch.setattr(
        HTMLParser,
        "parse_starttag",
        lambda page, offset: fallback_offsets.append(offset)
        or original_parse(page, offset),
    )
    html = """<div class="x"><script>'<p>'</script><P id=1>a<br/><!-- c --><i id = 2><span hidden>b</span></div>"""
    assert Page(html, URL).shown_text(0) == "a\nb"
    assert fallback_offsets == [html.index("<script"), html.index("<i ")]
