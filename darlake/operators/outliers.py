"""Outlier detection using interquartile range (IQR) fences, fitted sequentially per column."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darlake.functions.predicates import null_or_between
from darlake.operators.quality import build_funnel_steps, surviving_counts
from darlake.operators.quantiles import compute_column_quantiles
from darlake.schema import Schema
from darlake.session import create_local_dataframe

OUTLIER_COLUMNS = ("prix", "surface_m2", "prix_m2")
# Fences lie this many IQRs below Q1 and above Q3.
IQR_MULTIPLIER = 3.0

_REPORT_SCHEMA: Schema = {
    "pass_no": "int",
    "column_name": "string",
    **dict.fromkeys(("q1", "q3", "low_fence", "high_fence"), "double"),
    **dict.fromkeys(("rows_before", "rows_after"), "bigint"),
}

QuartileFunction = Callable[[DataFrame, str], Sequence[float] | None]


@dataclass(frozen=True)
class Fence:
    """Outlier bounds for a column. A column without values has no bounds, so no rows are filtered out."""

    column_name: str
    q1: float | None = None
    q3: float | None = None
    low_fence: float | None = None
    high_fence: float | None = None

    def admits(self) -> Column:
        """Return a predicate matching values that are null or within the fences (inclusive)."""
        if self.q1 is None:
            return F.lit(True)
        return null_or_between(F.col(self.column_name), self.low_fence, self.high_fence)


def exact_quartiles(frame: DataFrame, column: str) -> Sequence[float] | None:
    """Return the interpolated Q1 and Q3, or None if the column has no values."""
    return compute_column_quantiles(frame, [column], [0.25, 0.75]).get(column)


def approx_quartiles(
    frame: DataFrame, column: str, accuracy: int = 2000
) -> Sequence[float] | None:
    """Estimate Q1 and Q3 in one pass, with relative rank error at most ``1 / accuracy``."""
    return frame.agg(F.percentile_approx(column, [0.25, 0.75], accuracy)).first()[0]


def fit_fences(
    frame: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    quartiles: QuartileFunction = exact_quartiles,
    multiplier: float = IQR_MULTIPLIER,
) -> list[Fence]:
    """Fit one fence per column, each on the rows that pass the preceding fences."""
    fences = []
    for column in columns:
        fence = Fence(column)
        if (quartile_values := quartiles(frame, column)) is not None:
            q1, q3 = quartile_values
            fence = Fence(
                column, q1, q3, q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
            )
        fences.append(fence)
        frame = frame.filter(fence.admits())
    return fences


def build_fence_filters(fences: Sequence[Fence]) -> dict[str, Column]:
    """Return a named filter predicate for each fence, preserving order."""
    return {f"outlier_{fence.column_name}": fence.admits() for fence in fences}


def build_fence_report(frame: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return one row per filter pass with its quartiles, fences and row counts before and after."""
    steps = build_funnel_steps(*surviving_counts(frame, build_fence_filters(fences)))
    records = (
        {"pass_no": step["step_no"], **vars(fence), **step}
        for fence, step in zip(fences, steps)
    )
    return create_local_dataframe(frame.sparkSession, records, _REPORT_SCHEMA)
