"""Per-portal selectors and parsing rules for listing fields. Add a layout to support a new portal."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from darlake.sources.markup import Field, Selector, Page


@dataclass(frozen=True)
class Layout:
    """Page structure and parsing rules for one portal.

    Attributes:
        source: The portal's name in the ``source`` column.
        domain: Substring of every absolute listing URL on the portal.
        link_markers: Substrings that must all occur in the ``href`` of a listing link.
        id_terminator: Delimiter that ends the listing ID in the last URL segment.
        price_noise: Patterns removed, in this order, from a displayed price.
        price_floor: Minimum amount accepted as a sale price.
        city_separators: Delimiters that precede the city in a location, in order of precedence.
        city_noise: Patterns removed from a city name.
        labels: Mapping from listing column to its attribute labels, in order of precedence.
        type_label: Attribute label for the property type; if None, the type is inferred from the description.
        fields: Selectors for the raw text fields. A page is a listing if a heading or price heading is found.
    """

    source: str
    domain: str
    link_markers: tuple[str, ...]
    id_terminator: str
    price_noise: tuple[str, ...]
    price_floor: float
    city_separators: tuple[str, ...]
    city_noise: tuple[str, ...]
    labels: Mapping[str, tuple[str, ...]]
    type_label: str | None
    fields: Mapping[str, Field]


_BOX_A = [Selector("div", "sc-cd1c365e-1"), Selector("div", "sc-cd1c365e-2", nth=0)]

LAYOUT_A = Layout(
    source="portal_a",
    domain="portal-a.example",
    link_markers=("/fr/", "/appartement"),
    id_terminator=".",
    price_noise=(r"(?U)\s", "DH", "MAD", ","),
    price_floor=10_000,
    city_separators=(",",),
    city_noise=("Grand ",),
    labels={
        "surface_m2": ("Surface totale", "Surface habitable"),
        "nb_chambres": ("Chambres",),
        "nb_salles_bain": ("Salle de bain",),
        "etage": ("Étage",),
    },
    type_label=None,
    fields={
        "headings": Field([Selector("h1", nth=0)]),
        "titles": Field([Selector("h1", nth=0)]),
        "jsonld_blocks": Field(
            [Selector("script", having=("type", "application/ld+json"))],
            Page.source_text,
        ),
        "price_panels": Field(
            [Selector("div", "panel-body", nth=0), Selector("span", nth=0)]
        ),
        "og_titles": Field(
            [Selector("meta", having=("property", "og:title"), nth=0)],
            partial(Page.attribute, name="content"),
        ),
        "leaves": Field([Selector("*")], Page.leaf_text, containing="DH"),
        "locations": Field([Selector("span", "sc-16573058-17", nth=0)]),
        "pair_values": Field([*_BOX_A, Selector("span", nth=0)]),
        "pair_labels": Field([*_BOX_A, Selector("span", nth=1)]),
        "descriptions": Field([Selector("div", "sc-9bb253d7-0", nth=0)]),
    },
)

LAYOUT_B = Layout(
    source="portal_b",
    domain="portal-b.example",
    link_markers=("/appartement-",),
    id_terminator="-",
    price_noise=("[ \u00a0]", "DH", ","),
    price_floor=0,
    city_separators=(" à ", ","),
    city_noise=(),
    labels={
        "surface_m2": ("Surface",),
        "nb_chambres": ("Chambres",),
        "nb_salles_bain": ("Salles de bain",),
        "etage": ("Étage du bien",),
    },
    type_label="Type de bien",
    fields={
        "headings": Field([Selector("h1", nth=0)]),
        "titles": Field([Selector("h1", "searchTitle", nth=0)]),
        "price_headings": Field([Selector("h3", "orangeTit", nth=0)]),
        "locations": Field([Selector("h3", "greyTit", nth=0)]),
        "chips": Field([Selector("div", "adDetailFeature"), Selector("span")]),
        "pair_labels": Field(
            [
                Selector("div", "adMainFeature"),
                Selector("p", "adMainFeatureContentLabel", nth=0),
            ]
        ),
        "pair_values": Field(
            [
                Selector("div", "adMainFeature"),
                Selector("p", "adMainFeatureContentValue", nth=0),
            ]
        ),
        "descriptions": Field([Selector("div", "blockProp"), Selector("p", nth=0)]),
    },
)

LAYOUTS = (LAYOUT_A, LAYOUT_B)
