"""Column expressions for listing fields: property types, amenities and derived measures."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from darlake.functions.numbers import parse_decimal
from darlake.functions.text import remove, sentence_case
from darlake.schema import DEFAULT_TYPE, AMENITY_FLAGS

# Property types allowed in clean listings.
MAIN_TYPES = ("Appartement", "Villa", "Maison", "Riad", "Duplex")

# Keyword to property type, in order of precedence.
TYPE_KEYWORDS = {
    "appartement": "Appartement",
    "villa": "Villa",
    "maison": "Maison",
    "riad": "Riad",
    "duplex": "Duplex",
    "studio": "Studio",
    "bureau": "Bureau",
    "local": "Local Commercial",
}

# Keywords that set each amenity flag.
AMENITY_KEYWORDS = {
    "parking": ("parking", "garage"),
    "ascenseur": ("ascenseur",),
    "balcon": ("balcon", "terrasse"),
    "piscine": ("piscine",),
    "jardin": ("jardin",),
}


def canonical_type(kind: Column, types: Sequence[str] = MAIN_TYPES) -> Column:
    """Map a property type to its case-insensitive match in ``types``, falling back to the default type."""
    type_lookup = F.create_map(
        *(F.lit(text) for name in types for text in (name.lower(), name))
    )
    return F.coalesce(F.try_element_at(type_lookup, F.lower(kind)), F.lit(DEFAULT_TYPE))


def capitalized_type(kind: Column) -> Column:
    """Convert a property type to sentence case, preserving rare types such as ``Bureau``."""
    return F.coalesce(sentence_case(kind), F.lit(DEFAULT_TYPE))


def type_from_keywords(lower_text: Column) -> Column:
    """Infer the property type from the highest-precedence keyword in the text, using substring matching."""
    matches = (
        F.when(lower_text.contains(keyword), kind)
        for keyword, kind in TYPE_KEYWORDS.items()
    )
    return F.coalesce(*matches, F.lit(DEFAULT_TYPE))


def flags_from_keywords(lower_text: Column) -> dict[str, Column]:
    """Return a 0/1 column per amenity. Negation is ignored: ``sans ascenseur`` still sets the lift flag."""
    return {
        flag: reduce(operator.or_, map(lower_text.contains, keywords)).cast("int")
        for flag, keywords in AMENITY_KEYWORDS.items()
    }


def parse_surface(text: Column) -> Column:
    """Parse text such as ``1 200 m²``, truncating to whole square metres."""
    surface = parse_decimal(remove(text, "m²", " "))
    return surface - surface % 1


def unit_price() -> Column:
    """Return the unrounded price per square metre; null unless the surface area is positive."""
    return F.when(F.col("surface_m2") > 0, F.col("prix") / F.col("surface_m2"))


def rounded_unit_price() -> Column:
    """Return the price per square metre, rounded half-even to 2 decimals. Scaling before dividing keeps ties exact."""
    return F.when(
        F.col("surface_m2") > 0, F.rint(F.col("prix") * 100 / F.col("surface_m2")) / 100
    )


def amenity_score(null_as_zero: bool = False) -> Column:
    """Count a listing's amenities; null if any flag is null, unless ``null_as_zero`` is set."""
    return reduce(
        operator.add,
        (F.zeroifnull(flag) if null_as_zero else F.col(flag) for flag in AMENITY_FLAGS),
    )
