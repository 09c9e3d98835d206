"""A merge-on-read star schema on plain Parquet, which does not support in-place updates.

To avoid rewriting the whole fact table for every batch, a load writes only its new facts, new
dimension members and price updates, and readers apply the updates with a join. Incremental loads
do not scan existing facts either: row counts and maximum ids are stored in each version's manifest,
and URLs are looked up in a narrow index sorted by URL hash. ``compact`` runs as a separate job and
merges the changes into the affected blocks (id-range partitions). Superseded files are never deleted
here, so concurrent readers are safe.
"""

import math
import threading
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.functions.predicates import MAX_PUSHDOWN_VALUES, isin_pushdown
from darlake.operators.star import (
    ARRIVAL_ORDER,
    DIMENSIONS,
    FACT_KEYS,
    FACT_UPDATE_SCHEMA,
    LOADED_FACT_SCHEMA,
    UPDATE_KEY_SCHEMA,
    Dimension,
    Dimensions,
    Star,
    apply_updates,
    plan_changes,
)
from darlake.schema import TABLE_SCHEMAS, Schema
from darlake.session import run_concurrently, stage
from darlake.sources import storage
from darlake.sources.commits import CommitLog, CommitScope
from darlake.sources.reports import read_report, write_report
from darlake.sources.tables import read_parquet_dirs, read_table

IDS_PER_BLOCK = 10_000_000
# Target URLs per index file (about 1 MB). The file count is capped at the number of shuffle partitions.
URLS_PER_FILE = 25_000

_FACTS_TABLE = "fact_annonces"
_UPDATES_TABLE = "fact_updates"
_URL_INDEX_TABLE = "fact_urls"
_MANIFESTS_TABLE = "manifests"

_URL_INDEX_SCHEMA: Schema = {"url_hash": "bigint", "url": "string", "id": "bigint"}
# The state after a commit: the fact count, the maximum ids, and the fact and URL index directories.
# ``ids_before`` and ``facts_before`` are the maximum id and the fact count before the load.
_MANIFEST_SCHEMA: Schema = {
    **dict.fromkeys(("facts", *FACT_KEYS, "facts_before", "ids_before"), "bigint"),
    **dict.fromkeys(("blocks", "url_folders"), "array<string>"),
}


def warehouse_path(output_dir: str) -> str:
    """Return the warehouse path under a job's output directory."""
    return f"{output_dir}/warehouse"


def read_star(
    spark: SparkSession, data_dir: str, dimensions: Sequence[Dimension] = DIMENSIONS
) -> Star:
    """Read the star schema from the warehouse under ``data_dir``, falling back to its plain Parquet tables.

    Request only the dimensions you need, as each one adds a join.
    """
    if _warehouse_exists(spark, data_dir):
        star = Warehouse(spark, warehouse_path(data_dir)).read()
        return Star(
            star.facts,
            {dimension: star.dimensions[dimension] for dimension in dimensions},
        )
    null_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in UPDATE_KEY_SCHEMA.items()
    }
    facts = read_table(spark, data_dir, _FACTS_TABLE).withColumns(null_columns)
    return Star(facts, read_dimensions(spark, data_dir, dimensions))


def read_dimensions(
    spark: SparkSession, data_dir: str, dimensions: Sequence[Dimension] = DIMENSIONS
) -> Dimensions:
    """Read the same dimensions as ``read_star``. With plain Parquet tables, the fact table need not exist."""
    if _warehouse_exists(spark, data_dir):
        return read_star(spark, data_dir, dimensions).dimensions
    return {
        dimension: read_table(spark, data_dir, dimension.table)
        for dimension in dimensions
    }


def register_views(star: Star) -> None:
    """Register temp views for the four star schema tables and the denormalized listings (``annonces``)."""
    star.facts.createOrReplaceTempView(_FACTS_TABLE)
    for dimension, members in star.dimensions.items():
        members.createOrReplaceTempView(dimension.table)
    star.listings().createOrReplaceTempView("annonces")


class Warehouse:
    """Manages the star schema tables under ``root``. The first load creates them, seeded from ``initial`` if given."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Star | None = None,
        ids_per_block: int = IDS_PER_BLOCK,
    ) -> None:
        self._spark = spark
        self._root = root
        self._initial = initial
        self._block = F.zeroifnull(F.floor(F.col("id") / ids_per_block)).alias("block")
        self._log = CommitLog(spark, root)
        self._writing = threading.Lock()

    def read(self) -> Star:
        """Read the star schema at the latest committed version."""
        versions = self._log.read().live()
        return self._star(
            versions, self._manifest(versions[-1])["blocks"] if versions else []
        )

    def load(
        self, listings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, key: str = ""
    ) -> int:
        """Upsert listings by URL and return the committed version.

        New URLs are inserted. For existing URLs, only the price, surface area and update time change.
        The load is atomic and idempotent: repeating a ``key`` is a no-op.
        """
        with self._writing:
            history = self._log.read()
            if (version := history.number_of(key)) is not None:
                return version
            version, live_versions = history.next_number(), history.live()
            manifest = (
                self._append(version, live_versions, listings, order)
                if live_versions
                else self._create(version, listings, order)
            )
            self._commit(
                version,
                manifest,
                CommitScope.CHANGES if live_versions else CommitScope.FULL,
                key,
            )
            return version

    def insertions(self, version: int) -> tuple[int, DataFrame]:
        """Return the fact count before the load at ``version`` and the facts that load inserted."""
        manifest = self._manifest(version)
        written_facts = self._table(
            LOADED_FACT_SCHEMA, [_folder(_FACTS_TABLE, version)]
        )
        return manifest["facts_before"], written_facts.filter(
            F.col("id") > manifest["ids_before"]
        )

    def compact(self) -> None:
        """Merge the loads since the last compaction into the fact table, rewriting only the affected blocks."""
        with self._writing:
            history = self._log.read()
            version = history.next_number()
            live_versions = history.live()
            if len(live_versions) < 2:
                return
            manifest = self._manifest(live_versions[-1])
            delta_versions = live_versions[1:]
            changed_ids = self._table(
                {"id": "bigint"},
                [
                    _folder(name, delta)
                    for name in (_FACTS_TABLE, _UPDATES_TABLE)
                    for delta in delta_versions
                ],
            )
            changed_suffixes = tuple(
                f"/block={block}"
                for (block,) in changed_ids.select(self._block).distinct().collect()
            )
            star = self._star(
                live_versions,
                [
                    block
                    for block in manifest["blocks"]
                    if block.endswith(changed_suffixes)
                ],
            )
            unchanged_blocks = [
                block
                for block in manifest["blocks"]
                if not block.endswith(changed_suffixes)
            ]
            inserted_count = (
                manifest["facts"] - self._manifest(live_versions[0])["facts"]
            )
            url_index_dir = self._write_urls(
                self._table(
                    _URL_INDEX_SCHEMA, manifest["url_folders"][-len(delta_versions) :]
                ),
                inserted_count,
                version,
            )
            manifest["blocks"] = unchanged_blocks + self._write_blocks(star, version)
            manifest["url_folders"][-len(delta_versions) :] = [url_index_dir]
            self._commit(version, manifest, CommitScope.FULL)

    def _create(self, version: int, listings: DataFrame, order: Sequence[str]) -> dict:
        star = self._star([], [])
        initial_totals = _totals(star.facts)
        changes = plan_changes(
            star.dimensions,
            star.facts.select("url", "id"),
            initial_totals,
            listings,
            order,
        )
        blocks = self._write_blocks(star.merged(changes), version)
        facts = self._table(LOADED_FACT_SCHEMA, blocks)
        # New ids are greater than all existing ids, so this filter skips files whose facts were already counted.
        updated_totals = _compute_updated_totals(
            initial_totals, facts.filter(F.col("id") > initial_totals["id"])
        )
        url_index_dir = self._write_urls(facts, updated_totals["facts"], version)
        return (
            updated_totals
            | _baseline_totals(initial_totals)
            | {"blocks": blocks, "url_folders": [url_index_dir]}
        )

    def _append(
        self,
        version: int,
        live_versions: list[int],
        listings: DataFrame,
        order: Sequence[str],
    ) -> dict:
        prev_manifest = self._manifest(live_versions[-1])
        existing_urls = _prune_url_index(
            self._table(_URL_INDEX_SCHEMA, prev_manifest["url_folders"]), listings
        )
        changes = plan_changes(
            self._dimensions(live_versions),
            existing_urls,
            prev_manifest,
            listings,
            order,
        )
        new_facts, *_ = run_concurrently(
            self._spark,
            partial(stage, changes.facts, self._path(_FACTS_TABLE, version)),
            partial(stage, changes.updates, self._path(_UPDATES_TABLE, version)),
            partial(self._write_dimensions, changes.members, version),
        )
        updated_totals = _compute_updated_totals(prev_manifest, new_facts)
        url_index_dir = self._write_urls(
            new_facts, updated_totals["facts"] - prev_manifest["facts"], version
        )
        return (
            prev_manifest
            | updated_totals
            | _baseline_totals(prev_manifest)
            | {"url_folders": [*prev_manifest["url_folders"], url_index_dir]}
        )

    def _star(self, versions: list[int], blocks: list[str]) -> Star:
        """Build the star schema from ``blocks``, applying the inserts and updates of every version after the first."""
        if not versions and self._initial is not None:
            return self._initial
        delta_versions = versions[1:]
        facts = self._table(
            LOADED_FACT_SCHEMA,
            blocks + [_folder(_FACTS_TABLE, delta) for delta in delta_versions],
        )
        if delta_versions:
            facts = apply_updates(
                facts,
                self._table(
                    FACT_UPDATE_SCHEMA,
                    [_folder(_UPDATES_TABLE, delta) for delta in delta_versions],
                ),
            )
        return Star(facts, self._dimensions(versions))

    def _dimensions(self, versions: list[int]) -> Dimensions:
        return {
            dimension: self._table(
                TABLE_SCHEMAS[dimension.table],
                [_folder(dimension.table, version) for version in versions],
            )
            for dimension in DIMENSIONS
        }

    def _write_blocks(self, star: Star, version: int) -> list[str]:
        path = self._path(_FACTS_TABLE, version)
        run_concurrently(
            self._spark,
            partial(
                star.facts.select("*", self._block).write.parquet,
                path,
                "overwrite",
                partitionBy="block",
            ),
            partial(self._write_dimensions, star.dimensions, version),
        )
        names = storage.list_dir(self._spark, path)
        return [
            f"{_folder(_FACTS_TABLE, version)}/{name}"
            for name in names
            if name.startswith("block=")
        ]

    def _write_dimensions(self, dimensions: Dimensions, version: int) -> None:
        writes = (
            partial(stage, members, self._path(dimension.table, version))
            for dimension, members in dimensions.items()
        )
        run_concurrently(self._spark, *writes)

    def _write_urls(self, facts: DataFrame, row_count: int, version: int) -> str:
        """Write the URL index for ``row_count`` facts and return its relative path.

        Hashes are uniformly distributed, so equal-width range partitions avoid the sampling pass of a global ``sort``.
        """
        max_files = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        num_files = max(1, min(math.ceil(row_count / URLS_PER_FILE), max_files))
        partition_id = F.floor((F.col("url_hash") / 2.0**64 + 0.5) * num_files).cast(
            "int"
        )
        url_index = facts.select(F.xxhash64("url").alias("url_hash"), "url", "id")
        stage(
            url_index.repartitionById(num_files, partition_id).sortWithinPartitions(
                "url_hash"
            ),
            self._path(_URL_INDEX_TABLE, version),
        )
        return _folder(_URL_INDEX_TABLE, version)

    def _commit(
        self, version: int, manifest: dict, scope: CommitScope, key: str = ""
    ) -> None:
        write_report(
            self._spark,
            manifest,
            _MANIFEST_SCHEMA,
            self._path(_MANIFESTS_TABLE, version),
        )
        self._log.commit(version, scope, key)

    def _manifest(self, version: int) -> dict:
        return read_report(
            self._spark, self._path(_MANIFESTS_TABLE, version), _MANIFEST_SCHEMA
        )

    def _table(self, schema: Schema, relative_paths: list[str]) -> DataFrame:
        return read_parquet_dirs(
            self._spark, schema, *(f"{self._root}/{path}" for path in relative_paths)
        )

    def _path(self, table: str, version: int) -> str:
        return f"{self._root}/{_folder(table, version)}"


def _folder(table: str, version: int) -> str:
    return f"{table}/load-{version:06d}"


def _totals(facts: DataFrame) -> dict[str, int]:
    max_ids = (F.zeroifnull(F.max(key)).alias(key) for key in FACT_KEYS)
    return facts.agg(F.count("*").alias("facts"), *max_ids).first().asDict()


def _compute_updated_totals(prev_totals: dict, new_facts: DataFrame) -> dict[str, int]:
    delta_totals = _totals(new_facts)
    return {
        "facts": prev_totals["facts"] + delta_totals["facts"],
        **{key: max(prev_totals[key], delta_totals[key]) for key in FACT_KEYS},
    }


def _baseline_totals(totals: dict) -> dict[str, int]:
    return {"facts_before": totals["facts"], "ids_before": totals["id"]}


def _prune_url_index(url_index: DataFrame, listings: DataFrame) -> DataFrame:
    """Return a superset of the (url, id) index entries that match ``listings``.

    For small batches, predicate pushdown limits the scan to Parquet pages that may contain a match.
    """
    hashes = [
        url_hash
        for (url_hash,) in listings.select(F.xxhash64("url")).take(
            MAX_PUSHDOWN_VALUES + 1
        )
    ]
    candidates = (
        url_index.filter(isin_pushdown(F.col("url_hash"), hashes))
        if len(hashes) <= MAX_PUSHDOWN_VALUES
        else url_index
    )
    return candidates.select("url", "id")


def _warehouse_exists(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the warehouse has a committed load, ignoring files left by a failed first load."""
    return bool(CommitLog(spark, warehouse_path(data_dir)).read().live())
