"""Lookup joins that broadcast small tables and otherwise salt hot keys to handle skew."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keys = tuple[str, ...]
Lookups = Mapping[Keys, DataFrame]

_BYTES_PER_FIELD = 16

# A key is hot if it has at least about 3 / _PROBES of the rows. Hot keys are salted into _SALTS buckets.
_PROBES = 1000
_SALTS = 256


def is_broadcastable(*frames: DataFrame) -> bool:
    """Whether flat frames, together, measure at most ``spark.sql.autoBroadcastJoinThreshold``.

    Spark can only guess the size of a computed frame. Measuring takes a pass, so pass stored ones.
    """
    if not frames:
        return True

    def estimate_row_bytes(frame: DataFrame) -> DataFrame:
        string_sizes = (
            F.zeroifnull(F.octet_length(name))
            for name, dtype in frame.dtypes
            if dtype == "string"
        )
        return frame.select(
            sum(
                string_sizes,
                F.lit(_BYTES_PER_FIELD * len(frame.columns)).cast("bigint"),
            ).alias("bytes")
        )

    threshold = (
        frames[0]
        .sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    sizes = reduce(DataFrame.union, map(estimate_row_bytes, frames))
    return threshold > 0 and (sizes.agg(F.sum("bytes")).first()[0] or 0) <= threshold


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    known_small: bool = False,
) -> DataFrame:
    """Join ``rows`` to a single lookup table. See ``lookup_joins``."""
    return lookup_joins(rows, {tuple(keys): lookup}, how, known_small)


def lookup_joins(
    rows: DataFrame,
    lookups: Lookups,
    how: str,
    known_small: bool = False,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join possibly skewed ``rows`` to lookup tables with unique keys, using inner, left, semi or anti joins.

    Small tables are broadcast; set ``known_small`` to skip the size check if ``is_broadcastable`` already
    passed. For larger tables, hot keys are salted and only their lookup rows are replicated. The salt
    is a hash of ``salt_by``, or of the whole row, so partitioning is deterministic across task retries.
    """
    large_lookup_keys = []
    if not known_small and not is_broadcastable(*lookups.values()):
        large_lookup_keys = [
            keys
            for keys, lookup in lookups.items()
            if len(lookups) == 1 or not is_broadcastable(lookup)
        ]
    hot_key_hashes = (
        _hot_hashes(rows, large_lookup_keys)
        if large_lookup_keys and not rows.isStreaming
        else {}
    )
    row_hash = F.hash(*(salt_by or rows.columns))
    for keys, lookup in lookups.items():
        if hot_key_hashes.get(keys):
            num_salts = F.when(
                F.hash(*keys).isin(hot_key_hashes[keys]), _SALTS
            ).otherwise(1)
            salted_lookup = lookup.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            rows = (
                rows.withColumn("_salt", F.pmod(row_hash, num_salts))
                .join(salted_lookup, [*keys, "_salt"], how)
                .drop("_salt")
            )
        else:
            rows = rows.join(
                lookup if keys in large_lookup_keys else F.broadcast(lookup),
                list(keys),
                how,
            )
    return rows


def _hot_hashes(rows: DataFrame, key_lists: Sequence[Keys]) -> dict[Keys, list[int]]:
    """Find hot keys as hashes that span three or more evenly spaced quantiles, in one pass without shuffling rows."""
    probabilities = F.expr(
        f"array{tuple(index / _PROBES for index in range(_PROBES + 1))}"
    )
    hash_quantiles = rows.agg(
        *(
            F.percentile_approx(F.hash(*keys), probabilities, 2 * _PROBES)
            for keys in key_lists
        )
    ).first()
    return {
        keys: [key_hash for key_hash, count in Counter(quantiles).items() if count > 2]
        for keys, quantiles in zip(key_lists, hash_quantiles)
    }
