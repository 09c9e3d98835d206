"""Running totals of listings and prices per collection day and portal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.functions.numbers import round_half_up
from darlake.operators.cleaning import normalize_nulls
from darlake.schema import RAW_LISTING_SCHEMA, Schema
from darlake.session import stage
from darlake.sources.commits import CommitLog, CommitScope
from darlake.sources.tables import read_parquet_dirs

_DAILY_KEY_COLUMNS = ("date_scraping", "source")
_COUNTED_LISTINGS_SCHEMA: Schema = {
    name: RAW_LISTING_SCHEMA[name]
    for name in ("ingest_seq", *_DAILY_KEY_COLUMNS, "prix")
}
_MEASURES_SCHEMA: Schema = {
    "nb_annonces": "bigint",
    "avec_prix": "bigint",
    "prix_total": "double",
}
_TOTALS_SCHEMA: Schema = {
    **{name: RAW_LISTING_SCHEMA[name] for name in _DAILY_KEY_COLUMNS},
    **_MEASURES_SCHEMA,
}


class DailyVolume:
    """Counts each ``ingest_seq`` exactly once, even with late or duplicate deliveries.

    Data can be arbitrarily late, so no watermark is safe. A streaming ``dropDuplicates`` would have
    unbounded state and shuffle all duplicates of an id to one task. Ids are stored in Parquet instead:
    each micro-batch reads only its own id range, and rows are deduplicated map-side before the shuffle.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._log = CommitLog(spark, root)

    def add(self, raw: DataFrame, key: str = "") -> None:
        """Add previously uncounted rows to the stored totals. Repeating a ``key`` is a no-op."""
        history = self._log.read()
        if history.number_of(key) is not None:
            return
        version = history.next_number()
        live_versions = history.live()
        min_seq, max_seq = raw.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
        counted_df = self._read(
            "counted", _COUNTED_LISTINGS_SCHEMA, live_versions
        ).filter(F.col("ingest_seq").between(min_seq, max_seq))
        new_df = (
            normalize_nulls(raw.select(*_COUNTED_LISTINGS_SCHEMA))
            .distinct()
            .join(counted_df, "ingest_seq", "left_anti")
        )
        increments_df = stage(new_df, self._folder("counted", version)).select(
            *_DAILY_KEY_COLUMNS,
            F.lit(1).alias("nb_annonces"),
            F.col("prix").isNotNull().cast("int").alias("avec_prix"),
            F.col("prix").alias("prix_total"),
        )
        daily_groups = (
            self._read("totals", _TOTALS_SCHEMA, live_versions[-1:])
            .unionByName(increments_df)
            .groupBy(*_DAILY_KEY_COLUMNS)
        )
        stage(
            daily_groups.agg(*(F.sum(name).alias(name) for name in _MEASURES_SCHEMA)),
            self._folder("totals", version),
        )
        self._log.commit(version, CommitScope.CHANGES, key)

    def totals(self) -> DataFrame:
        """Return the listing count and mean price per day and portal, as of the latest commit."""
        mean_price = round_half_up(F.try_divide("prix_total", "avec_prix"))
        totals_df = self._read("totals", _TOTALS_SCHEMA, self._log.read().live()[-1:])
        return totals_df.select(
            *_DAILY_KEY_COLUMNS, "nb_annonces", mean_price.alias("prix_moyen")
        )

    def _read(self, table: str, schema: Schema, rounds: list[int]) -> DataFrame:
        return read_parquet_dirs(
            self._spark, schema, *(self._folder(table, version) for version in rounds)
        )

    def _folder(self, table: str, version: int) -> str:
        return f"{self._root}/{table}/round-{version:06d}"
