"""Extract prices and localities from a page's JSON-LD blocks.

Blocks are parsed as variants because they have no fixed schema: a block may hold one item or a list,
and prices may be numbers or display text. Malformed JSON is skipped.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from darlake.functions.arrays import first_non_null, take_while
from darlake.functions.text import empty_to_null

# JSON paths to an item's price, in order of precedence.
PRICE_PATHS = ("$.offers.price", "$.offers.lowPrice", "$.price")


def allow_repeated_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark rejects them unless this config is set."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_documents(texts: Column) -> Column:
    """Parse strings into variants, dropping any that do not hold exactly one valid JSON value.

    Spark ignores trailing content after the first value, so each string is parsed as the first element
    of a two-element array.
    """
    pairs = F.transform(
        texts,
        lambda text: F.try_parse_json(
            F.concat(F.lit("["), text, F.lit(",0]"))
        ).try_cast("array<variant>"),
    )
    return F.transform(
        F.filter(pairs, lambda pair: F.size(pair) == 2), lambda pair: pair[0]
    )


def extract_price_texts(blocks: Column) -> Column:
    """Return each item's price as a string, in page order; null for items without a price."""
    return F.transform(
        _extract_valid_items(blocks, "$.offers"),
        lambda item: F.coalesce(
            *(
                _json_value_to_text(F.try_variant_get(item, path, "variant"))
                for path in PRICE_PATHS
            )
        ),
    )


def extract_locality(blocks: Column) -> Column:
    """Return the first non-empty ``address.addressLocality`` on the page."""
    return first_non_null(
        F.transform(
            _extract_valid_items(blocks, "$.address"),
            lambda item: empty_to_null(
                F.try_variant_get(item, "$.address.addressLocality", "string")
            ),
        )
    )


def _extract_valid_items(blocks: Column, path: str) -> Column:
    """Flatten the blocks into one array of items, truncating each block at its first invalid item.

    A valid item is a JSON object whose value at ``path`` is either missing or also an object.
    """

    def is_valid(item: Column) -> Column:
        is_missing = F.try_variant_get(item, path, "variant").isNull()
        return _is_object(item, "$") & (is_missing | _is_object(item, path))

    item_arrays = F.transform(
        parse_documents(blocks),
        lambda value: F.coalesce(value.try_cast("array<variant>"), F.array(value)),
    )
    return F.flatten(
        F.transform(item_arrays, lambda items: take_while(items, is_valid))
    )


def _is_object(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "map<string,variant>").isNotNull()


def _json_value_to_text(value: Column) -> Column:
    """Cast a JSON value to a string without scientific notation; null for JSON null, empty strings and numeric 0."""
    number = value.try_cast("decimal(38,10)")
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.when(number != 0, number.cast("string"))).otherwise(
        empty_to_null(value.try_cast("string"))
    )
