"""Unicode-aware string expressions. Spark's ``trim`` and ``\\d`` only handle ASCII."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are kept."""
    return F.nullif(text, F.lit(""))


def remove(text: Column, *patterns: str) -> Column:
    """Remove all matches of each regex, applying the patterns in order."""
    for pattern in patterns:
        text = F.regexp_replace(text, pattern, "")
    return text


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return remove(text, r"(?U)\A\s+|(?<!\s)\s++\z")


def first_word(text: Column) -> Column:
    """Return the first whitespace-delimited word."""
    return F.regexp_extract(text, r"(?U)\S+", 0)


def sentence_case(text: Column) -> Column:
    """Upper-case the first character and lower-case the rest."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, so that ``el-jadida`` becomes ``El-Jadida``."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+\P{L}*|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, sentence_case), "")


def normalize_name(text: Column) -> Column:
    """Trim and title-case a name. Most are already normalized, so a much cheaper regex check skips those."""
    word_pattern = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]*+"
    return F.when(
        text.rlike(rf"\A{word_pattern}(?:[ '-]{word_pattern})*+\z"), text
    ).otherwise(title_case(strip(text)))


def first_number(text: Column) -> Column:
    """Parse the first run of decimal digits, in any script, as a double; null if there is none."""
    digits = F.regexp_extract(text, r"\p{Nd}+", 0)
    return F.translate(digits, *_build_digit_translation()).try_cast("double")


def parse_iso_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date; null if invalid. A plain cast would also accept ``2024`` and ``2024-6-1``."""
    return F.regexp_extract(
        text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0
    ).try_cast("date")


@cache
def _build_digit_translation() -> tuple[str, str]:
    digits = [char for char in map(chr, range(128, sys.maxunicode)) if char.isdecimal()]
    return "".join(digits), "".join(str(unicodedata.decimal(char)) for char in digits)
