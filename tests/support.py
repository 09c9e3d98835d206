"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from darlake.schema import AMENITY_FLAGS, TABLE_SCHEMAS
from darlake.session import create_local_dataframe
from darlake.sources.tables import table_path

# Disable partition coalescing and automatic broadcast joins to mimic execution on large tables.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

BATCH_1 = datetime(2024, 6, 1, 8, 0)
BATCH_2 = datetime(2024, 6, 1, 8, 15)
BATCH_3 = datetime(2024, 6, 2, 8, 0)


def listing(seq: int, **fields) -> dict:
    """Build a valid synthetic raw listing whose title and URL are unique to ``seq``."""
    return {
        "ingest_seq": seq,
        "batch_at": BATCH_1,
        "id_annonce": str(seq),
        "source": "portal_a",
        "type_bien": "Appartement",
        "ville": "Rabat",
        "prix": 900_000.0,
        "surface_m2": 90.0,
        "nb_chambres": "2",
        "nb_salles_bain": "1",
        "etage": "3",
        **dict.fromkeys(AMENITY_FLAGS, 0),
        "titre": f"Annonce {seq}",
        "description": "Calme.",
        "url": f"https://listings.example/{seq}",
        "date_scraping": date(2024, 6, 1),
        **fields,
    }


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Missing keys become null."""
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS[name])


def write_tables(spark: SparkSession, folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables as Parquet under ``folder`` and return its path."""
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(2).write.parquet(
            table_path(str(folder), name)
        )
    return str(folder)


def collect_records(df: DataFrame, *order: str) -> list[dict]:
    """Collect the rows as dicts, sorted by the ``order`` columns."""
    return sorted(
        (row.asDict(recursive=True) for row in df.collect()),
        key=lambda row: [row[key] for key in order],
    )


def column(df: DataFrame, name: str, order: str = "ingest_seq") -> list:
    """Collect the values of column ``name``, sorted by the ``order`` column."""
    return [row[name] for row in collect_records(df, order)]


def read_sample_records(data_dir: str, name: str) -> list[dict]:
    """Read a sample table as dicts without Spark. Sample CSV files are not split, so ``records_before`` is absent."""
    columns = [field for field in TABLE_SCHEMAS[name] if field != "records_before"]
    return [
        dict(zip(columns, row))
        for row in run_duckdb_query(data_dir, f"FROM {name}", columns)
    ]


def run_duckdb_query(
    data_dir: str, sql: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run DuckDB SQL over a data directory, checking the result's column names if they are given."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "**/*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        assert columns is None or result.columns == list(columns), (
            result.columns,
            columns,
        )
        return result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query, ignoring row order."""
    assert_same_rows(df.collect(), run_duckdb_query(data_dir, sql, df.columns))


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for differences in summation order."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _is_close(a, b)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ; first: {mismatches[0]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_value(value):
    if isinstance(value, Mapping):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, tuple | list)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | tuple)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b
