"""Numeric parsing, rounding and seeded hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point error can push a mean of doubles just off a rounding tie, depending on summation order.
# Rounding to this scale first makes the final rounding independent of partitioning.
_PRE_ROUND_SCALE = 8


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.when(~F.isnan(number), number)


def parse_decimal(text: Column, signed: bool = False) -> Column:
    """Parse digits with an optional decimal point; null if invalid. A plain cast would accept ``NaN`` and ``12d``."""
    sign = "[+-]?" if signed else ""
    return F.regexp_extract(
        text, rf"\A{sign}(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z", 0
    ).try_cast("double")


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null when ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def round_half_up(number: Column, scale: int = 0) -> Column:
    """Round a computed value with ties away from zero, as in the market reports."""
    return F.round(F.round(number, _PRE_ROUND_SCALE), scale)


def round_half_even(number: Column, scale: int = 0) -> Column:
    """Round a computed value with ties to even, as in the profiles."""
    return F.bround(F.round(number, _PRE_ROUND_SCALE), scale)


def seeded_hash(key: Column, seed: int, salt: str) -> Column:
    """Return a uniform, deterministic 64-bit hash of the key, unaffected by retries and row order.

    Different salts give independent hashes. Distinct 64-bit keys never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)
