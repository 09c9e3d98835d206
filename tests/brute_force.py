"""Sequential Python reference implementations of the HTML and CSV jobs, which cannot be expressed in SQL."""

import csv
import io
import json
import re
from collections.abc import Iterator
from datetime import date
from html.parser import HTMLParser
from urllib.parse import urljoin

from darlake.schema import AMENITY_FLAGS, LISTING_SCHEMA

DECIMAL_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)"


class Node:
    def __init__(self, tag: str, attrs: dict) -> None:
        self.tag = tag
        self.attrs = attrs
        self.children = []

    def all(
        self, tag: str | None = None, css_class: str | None = None
    ) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                if tag in (None, child.tag) and css_class in (
                    None,
                    *child.attrs.get("class", "").split(),
                ):
                    yield child
                yield from child.all(tag, css_class)

    def first(self, tag: str, css_class: str | None = None) -> "Node | None":
        return next(self.all(tag, css_class), None)

    def pieces(self) -> str:
        if self.tag in ("br", "script", "style"):
            return "\0" if self.tag == "br" else ""
        return "".join(
            child if isinstance(child, str) else child.pieces()
            for child in self.children
        )


class WellFormedPage(HTMLParser):
    def __init__(self, html: str | None) -> None:
        super().__init__()
        self.stack = [Node("page", {})]
        self.root = self.stack[0]
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, dict(attrs)))
        if tag not in ("br", "hr", "img", "link", "meta"):
            self.stack.append(self.stack[-1].children[-1])

    def handle_endtag(self, tag):
        if self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def text(node: Node | None) -> str:
    return (
        re.sub(r"[ \t\r\n\f]+", " ", node.pieces()).replace("\0", "\n").strip()
        if node
        else ""
    )


def decimal(value: str | None, sign_pattern: str = "") -> float | None:
    return (
        float(value)
        if value and re.fullmatch(sign_pattern + DECIMAL_PATTERN, value)
        else None
    )


def parse_portal_a_price(value: object) -> float | None:
    amount = decimal(re.sub("DH|MAD|,", "", "".join(str(value).split())))
    return amount if amount and amount >= 10_000 else None


class AdPage:
    def __init__(self, page: dict) -> None:
        self.page = page
        self.is_a = page["source"] == "portal_a"
        self.root = WellFormedPage(page["html"]).root
        scripts = self.root.all("script")
        self.blocks = [
            "".join(node.children)
            for node in scripts
            if node.attrs.get("type") == "application/ld+json"
        ]
        self.title = text(self.root.first("h1", None if self.is_a else "searchTitle"))
        paragraphs = [
            p for block in self.root.all("div", "blockProp") for p in block.all("p")
        ] + [None]
        self.description = text(
            self.root.first("div", "sc-9bb253d7-0") if self.is_a else paragraphs[0]
        )

    def items(self, section_key: str) -> Iterator[tuple[dict, dict]]:
        for block in self.blocks:
            try:
                value = json.loads(block)
            except ValueError:
                continue
            for item in value if isinstance(value, list) else [value]:
                if not isinstance(item, dict) or not isinstance(
                    item.get(section_key, {}), dict
                ):
                    break
                yield item, item.get(section_key, {})

    def jsonld_price(self) -> float | None:
        candidates = (
            [offer.get("price"), offer.get("lowPrice"), item.get("price")]
            for item, offer in self.items("offers")
        )
        return next(
            filter(
                None,
                (
                    parse_portal_a_price(next(filter(None, values), ""))
                    for values in candidates
                ),
            ),
            None,
        )

    def price(self) -> tuple[float | None, str | None]:
        if not self.is_a:
            return (
                decimal(
                    re.sub("[ \xa0,]|DH", "", text(self.root.first("h3", "orangeTit")))
                ),
                None,
            )
        panel = self.root.first("div", "panel-body")
        body = self.root.first("body") or self.root
        og_titles = [
            node.attrs["content"]
            for node in self.root.all("meta")
            if node.attrs.get("property") == "og:title"
        ]
        leaf_texts = [text(node) for node in body.all() if not any(node.all())]
        candidates = [
            ("jsonld", self.jsonld_price()),
            ("panel", text(panel and panel.first("span"))),
            *(
                ("og_title", amount)
                for title in og_titles[:1]
                for amount in re.findall(r"([\d\s]+)DH", title)[:1]
            ),
            *(
                ("text", leaf)
                for leaf in leaf_texts
                if len(leaf) < 30 and "DH" in leaf and "DH/" not in leaf
            ),
        ]
        return next(
            (
                (parse_portal_a_price(value), origin)
                for origin, value in candidates
                if parse_portal_a_price(value)
            ),
            (None, None),
        )

    def place(self) -> tuple[str | None, str | None]:
        node = (
            self.root.first("span", "sc-16573058-17")
            if self.is_a
            else self.root.first("h3", "greyTit")
        )
        location = text(node)
        if self.is_a and node is None:
            location = next(
                filter(
                    None,
                    (
                        address.get("addressLocality")
                        for _, address in self.items("address")
                    ),
                ),
                "",
            )
        city = location.rpartition(
            " à " if not self.is_a and " à " in location else ","
        )[2]
        return (
            location or None,
            (city.replace("Grand ", "") if self.is_a else city).strip() or None,
        )

    def attributes(self) -> dict[str, str]:
        pairs = []
        if self.is_a:
            for div in self.root.all("div", "sc-cd1c365e-1"):
                content = div.first("div", "sc-cd1c365e-2")
                pairs.append(
                    [text(span) for span in content.all("span")][1::-1]
                    if content
                    else []
                )
            return dict(pair for pair in pairs if len(pair) == 2)
        label_keywords = {
            "Chambres": ["chambre"],
            "Salles de bain": ["salle", "bain"],
            "Pièces": ["pièce"],
        }
        for feature in (
            text(span)
            for div in self.root.all("div", "adDetailFeature")
            for span in div.all("span")
        ):
            matches = [
                (label, feature.split()[0])
                for label, words in label_keywords.items()
                if all(w in feature.lower() for w in words)
            ]
            pairs += [("Surface", feature)] if "m²" in feature else matches[:1]
        for div in self.root.all("div", "adMainFeature"):
            nodes = [
                div.first("p", f"adMainFeatureContent{suffix}")
                for suffix in ("Label", "Value")
            ]
            pairs += [tuple(map(text, nodes))] if all(nodes) else []
        return dict(pairs)

    def keywords(self) -> dict:
        attributes = self.attributes()
        type_text = f"{self.title}|{self.description if self.is_a else attributes.get('Type de bien')}".lower()
        property_types = (
            "Appartement|Villa|Maison|Riad|Duplex|Studio|Bureau|Local Commercial".split(
                "|"
            )
        )
        full_text = "|".join(
            [self.title, self.description, *attributes, *attributes.values()]
        ).lower()
        full_text = full_text.replace("garage", "parking").replace("terrasse", "balcon")
        property_type = next(
            (name for name in property_types if name.split()[0].lower() in type_text),
            property_types[0],
        )
        return {
            "type_bien": property_type,
            **{flag: int(flag in full_text) for flag in AMENITY_FLAGS},
        }

    def listing(self) -> dict | None:
        if not self.root.first("h1") and (
            self.is_a or not self.root.first("h3", "orangeTit")
        ):
            return None
        attributes = self.attributes()
        surface_labels = (
            ("Surface totale", "Surface habitable") if self.is_a else ("Surface",)
        )
        surface = decimal(
            re.sub(
                "m²| ",
                "",
                next(
                    (
                        attributes[label]
                        for label in surface_labels
                        if label in attributes
                    ),
                    "",
                ),
            )
        )
        fields = {
            **self.page,
            **self.keywords(),
            "id_annonce": self.page["url"]
            .rpartition("/")[2]
            .partition("." if self.is_a else "-")[0][:50]
            or None,
            "ville": self.place()[1],
            "prix": self.price()[0],
            "surface_m2": None if surface is None else surface // 1,
            "nb_chambres": attributes.get("Chambres") or None,
            "nb_salles_bain": attributes.get(
                "Salle de bain" if self.is_a else "Salles de bain"
            )
            or None,
            "etage": attributes.get("Étage" if self.is_a else "Étage du bien") or None,
            "titre": self.title or None,
            "description": self.description[:500] or None,
            "date_scraping": self.page["fetched_at"].date(),
        }
        return {name: fields[name] for name in ("page_id", *LISTING_SCHEMA)}


def extract_ad_links(page: dict) -> list[str]:
    markers = (
        ("/fr/", "/appartement") if page["source"] == "portal_a" else ("/appartement-",)
    )
    hrefs = (
        node.attrs.get("href", "")
        for node in WellFormedPage(page["html"]).root.all("a")
    )
    links = (
        urljoin(page["url"], href)
        for href in hrefs
        if all(marker in href for marker in markers)
    )
    return list(
        dict.fromkeys(
            link
            for link in links
            if page["source"].replace("_", "-") + ".example" in link
        )
    )


def simulate_collection_rounds(
    source: str,
    page_num: int,
    result_pages: list[dict],
    detail_pages: list[dict],
    quota: int = 20,
) -> list[dict]:
    """Simulate one portal's collection rounds by processing its result pages sequentially."""
    sorted_pages = sorted(
        result_pages, key=lambda row: (row["fetched_at"], row["fetch_id"])
    )
    links_by_page = {
        row["page_num"]: extract_ad_links(row)
        for row in sorted_pages
        if row["source"] == source
    }
    sorted_pages = sorted(
        detail_pages, key=lambda row: (row["fetched_at"], row["page_id"])
    )
    ads_by_url = {
        row["url"]: AdPage(row).listing()
        for row in sorted_pages
        if row["source"] == source
    }
    rounds = []
    while links_by_page.get(page_num):
        first_page, candidates = page_num, []
        while links_by_page.get(page_num) and len(candidates) < quota:
            candidates += [
                {**ads_by_url[link], "page_num": page_num}
                for link in links_by_page[page_num]
                if ads_by_url.get(link)
            ]
            page_num += 1
        rounds.append(
            {
                "first_page": first_page,
                "next_page": page_num,
                "taken": candidates[:quota],
                "left": len(candidates[quota:]),
            }
        )
    return rounds


def parse_csv_records(csv_text: str) -> list[dict]:
    """Parse CSV text into dicts keyed by column name, with missing values as None."""
    header, *rows = [
        row
        for row in csv.reader(io.StringIO(csv_text.removeprefix("\ufeff"), newline=""))
        if row
    ] or [[]]
    null_values = ("", "N/A", "n/a", "NA", "NaN", "nan", "None", "NULL", "null")
    return [
        dict.fromkeys(header)
        | {k: v for k, v in zip(header, row) if v not in null_values}
        for row in rows
    ]


def cast_record(record: dict) -> dict:
    typed = {name: record.get(name, "") for name in LISTING_SCHEMA}
    typed["prix"] = decimal(record.get("prix"), "[+-]?")
    typed["surface_m2"] = decimal(record.get("surface_m2", "0"), "[+-]?")
    for flag in AMENITY_FLAGS:
        number = decimal(record.get(flag, "0"), "[+-]?")
        typed[flag] = None if number is None else int(number)
    try:
        typed["date_scraping"] = date.fromisoformat(typed["date_scraping"] or "")
    except ValueError:
        typed["date_scraping"] = None
    return typed
