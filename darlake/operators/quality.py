"""Data quality checks that report issues without dropping rows or failing the run."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darlake.functions.numbers import nan_to_null, percent, round_half_even
from darlake.functions.predicates import all_not_null
from darlake.operators.cleaning import normalize_nulls
from darlake.operators.ordering import with_report_rank
from darlake.operators.star import Star
from darlake.schema import PORTALS, Schema

# Warning thresholds per batch and source: minimum row count and minimum percentage of rows with a price.
MIN_BATCH_ROWS = 10
MIN_PRICED_PERCENT = 50

# Warehouse constraints: non-nullable columns, unique keys and maximum string lengths.
NOT_NULL_COLUMNS = {
    "fact_annonces": ("id", "url"),
    "dim_localisation": ("id_loc", "ville"),
    "dim_type_bien": ("id_type", "type_bien"),
    "dim_source": ("id_source", "site_source"),
}
UNIQUE_KEYS = {
    "fact_annonces": ("id", "url"),
    "dim_localisation": ("id_loc", "ville,quartier"),
    "dim_type_bien": ("id_type", "type_bien"),
    "dim_source": ("id_source", "site_source"),
    "raw_listings": ("batch_at,url",),
}
MAX_LENGTH = {
    "id_annonce": 100,
    "nb_chambres": 20,
    "nb_salles_bain": 20,
    "etage": 50,
    "ville": 100,
    "quartier": 150,
    "type_bien": 50,
    "site_source": 50,
    "source": 50,
}

FUNNEL_STEP_SCHEMA: Schema = {
    "step_no": "int",
    "step": "string",
    "rows_before": "bigint",
    "rows_after": "bigint",
    "dropped": "bigint",
    "pct_dropped": "double",
}


def validate_batches(raw: DataFrame, sources: Sequence[str] = PORTALS) -> DataFrame:
    """Flag missing data, low row counts and low price coverage per batch and expected source."""

    def build_source_counts(source: str) -> Column:
        matches_source = F.col("source") == source
        return F.struct(
            F.lit(source).alias("source"),
            F.count_if(matches_source).alias("nb_annonces"),
            F.count_if(matches_source & nan_to_null(F.col("prix")).isNotNull()).alias(
                "avec_prix"
            ),
        )

    row_count = F.col("nb_annonces")
    priced_pct = percent(F.col("avec_prix"), row_count)
    batches = raw.groupBy("batch_at").agg(
        F.array(*map(build_source_counts, sources)).alias("deliveries")
    )
    return batches.select("batch_at", F.inline("deliveries")).withColumns(
        {
            "pct_prix": priced_pct,
            "warn_missing": row_count == 0,
            "warn_few_rows": (row_count > 0) & (row_count < MIN_BATCH_ROWS),
            "warn_few_prices": (row_count > 0) & (priced_pct < MIN_PRICED_PERCENT),
        }
    )


def missing_profile(frame: DataFrame) -> DataFrame:
    """Report columns with missing values (null, NaN or empty string), ranked by descending missing count."""
    null_counts = normalize_nulls(frame).agg(
        F.count("*").alias("_rows"),
        *(F.count_if(F.col(name).isNull()).alias(name) for name in frame.columns)
    )
    incomplete_columns = null_counts.unpivot(
        "_rows", None, "column_name", "nb_missing"
    ).filter(F.col("nb_missing") > 0)
    missing_pct = round_half_even(percent(F.col("nb_missing"), F.col("_rows")), 1)
    report = incomplete_columns.select(
        "column_name", "nb_missing", missing_pct.alias("pct_missing")
    )
    return with_report_rank(report, [F.desc("nb_missing"), "column_name"])


def audit_constraints(star: Star, raw_listings: DataFrame) -> DataFrame:
    """Count violations of each warehouse constraint in the stored tables and the raw listings to be loaded."""
    audits = [
        _audit_table("fact_annonces", star.facts),
        _audit_table("raw_listings", raw_listings),
    ]
    for dimension, dimension_df in star.dimensions.items():
        foreign_key_counts = (
            star.facts.filter(all_not_null(dimension.key))
            .groupBy(dimension.key)
            .count()
        )
        orphans = foreign_key_counts.join(dimension_df, dimension.key, "left_anti")
        audits += [
            _audit_table(dimension.table, dimension_df),
            _count_violations(
                "fact_annonces",
                orphans,
                {("reference", dimension.key): F.zeroifnull(F.sum("count"))},
            ),
        ]
    return reduce(DataFrame.unionByName, audits)


def surviving_counts(
    frame: DataFrame, rules: Mapping[str, Column]
) -> tuple[int, dict[str, int]]:
    """Count the input rows and the rows remaining after each successive rule, in one pass."""
    passes_rules, counts = F.lit(True), []
    for rule in rules.values():
        passes_rules &= rule
        counts.append(F.count_if(passes_rules))
    total, *remaining = frame.agg(F.count("*"), *counts).first()
    return total, dict(zip(rules, remaining))


def build_funnel_steps(total: int, remaining: Mapping[str, int]) -> list[dict]:
    """Build ``FUNNEL_STEP_SCHEMA`` records from the initial row count and the count after each step."""
    return [
        {
            "step_no": step_no,
            "step": step,
            "rows_before": before,
            "rows_after": after,
            "dropped": before - after,
            "pct_dropped": 100 * (before - after) / before if before else 0.0,
        }
        for step_no, (before, (step, after)) in enumerate(
            zip([total, *remaining.values()], remaining.items()), start=1
        )
    ]


def _audit_table(name: str, table: DataFrame) -> DataFrame:
    def count_duplicates(columns: list[str]) -> Column:
        return F.count_if(all_not_null(*columns)) - F.count_distinct(*columns)

    max_lengths = {
        column: limit for column, limit in MAX_LENGTH.items() if column in table.columns
    }
    checks = {
        **{
            ("not_null", column): F.count_if(F.col(column).isNull())
            for column in NOT_NULL_COLUMNS.get(name, ())
        },
        **{
            ("unique", key): count_duplicates(key.split(","))
            for key in UNIQUE_KEYS[name]
        },
        **{
            ("length", column): F.count_if(F.length(column) > limit)
            for column, limit in max_lengths.items()
        },
    }
    return _count_violations(name, table, checks)


def _count_violations(
    name: str, table: DataFrame, checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Return the violation count per rule and column, computed in a single aggregation."""
    results = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            violations.alias("violations"),
        )
        for (rule, column), violations in checks.items()
    )
    return table.agg(F.array(*results).alias("checks")).select(
        F.lit(name).alias("table_name"), F.inline("checks")
    )
