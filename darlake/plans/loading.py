"""Jobs that load and audit the warehouse."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.functions.listing import capitalized_type
from darlake.functions.predicates import all_not_null
from darlake.functions.text import parse_iso_date
from darlake.operators import market, quality, star
from darlake.operators.cleaning import CleaningRules, clean_listings
from darlake.operators.extraction import extract_listings
from darlake.operators.star import LOCATION, PROPERTY_TYPE, SOURCE, Dimension, Star
from darlake.plans.inputs import clean_rows, load_snapshot, resolve_output_dir
from darlake.schema import AMENITY_FLAGS, LISTING_SCHEMA
from darlake.session import run_concurrently, materialize, ensure_parallelism, stage
from darlake.sources.csv_files import parse_text_records
from darlake.sources.snapshots import refresh_snapshots, write_snapshots
from darlake.sources.tables import read_table
from darlake.sources.warehouse import (
    Warehouse,
    read_dimensions,
    read_star,
    warehouse_path,
)


def load_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw listings, upsert them into the existing warehouse and return the written facts."""
    return _denormalize_facts(_load_raw_listings(spark, data_dir, out_dir))


def load_latest_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the cleaned snapshots, upsert only the latest one and return the written facts."""
    output_root = resolve_output_dir(spark, out_dir)
    refresh_snapshots(
        read_table(spark, data_dir, "raw_listings"), f"{output_root}/snapshots"
    )
    warehouse = Warehouse(
        spark, warehouse_path(output_root), read_star(spark, data_dir)
    )
    load_snapshot(spark, f"{output_root}/snapshots", warehouse)
    return _denormalize_facts(warehouse.read())


def refreshed_market_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the market summary metrics before and after loading the raw listings."""

    def summarize(stage_name: str, star_schema: Star) -> DataFrame:
        return market.market_summary(star_schema.listings([LOCATION, SOURCE])).select(
            F.lit(stage_name).alias("stage"), "*"
        )

    before_df = summarize("before", read_star(spark, data_dir))
    return before_df.unionByName(
        summarize("after", _load_raw_listings(spark, data_dir, out_dir))
    )


def combine_and_load_all_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and load the listings, preserving rare property types, and return a post-load summary per type."""
    output_root = resolve_output_dir(spark, out_dir)
    initial_star = read_star(spark, data_dir)
    rules = CleaningRules(standard_type=capitalized_type)
    raw_df = read_table(spark, data_dir, "raw_listings")
    clean_df = materialize(clean_listings(raw_df, rules))
    warehouse = Warehouse(spark, warehouse_path(output_root), initial_star)
    run_concurrently(
        spark,
        partial(warehouse.load, clean_df),
        partial(write_snapshots, raw_df, clean_df, f"{output_root}/snapshots"),
    )
    return star.summarize_dimension_growth(
        initial_star, warehouse.read(), PROPERTY_TYPE
    )


def pages_to_city_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract listings from stored pages, clean each daily batch, build a warehouse and query prices by city."""
    extracted_df = extract_listings(
        ensure_parallelism(read_table(spark, data_dir, "detail_pages"))
    )
    raw_df = extracted_df.withColumnRenamed("page_id", "ingest_seq").withColumn(
        "batch_at", F.col("date_scraping").cast("timestamp_ntz")
    )
    warehouse = Warehouse(spark, warehouse_path(resolve_output_dir(spark, out_dir)))
    warehouse.load(materialize(clean_listings(materialize(raw_df))))
    return market.price_by_city(warehouse.read().listings([LOCATION]))


def stage_files_for_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce records from arbitrary CSV files for loading and look up their existing dimension keys."""
    columns = (
        "url",
        "prix",
        "surface_m2",
        *AMENITY_FLAGS,
        "ville",
        "quartier",
        "type_bien",
        "source",
    )
    records_df = parse_text_records(
        ensure_parallelism(read_table(spark, data_dir, "landing_files")),
        dict.fromkeys(columns),
    )
    resolved_df = star.resolve_keys(
        star.prepare_for_load(star.coerce_text_records(records_df)),
        read_dimensions(spark, data_dir),
    )
    return resolved_df.select(
        "file_path",
        "record_no",
        *columns,
        *(dimension.key for dimension in star.DIMENSIONS),
    )


def load_landing_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert uncleaned CSV records, including districts, into the warehouse and return a summary per portal.

    Each file's write time is used as its batch timestamp. Records without a URL cannot be loaded and are dropped.
    """
    files_df = read_table(spark, data_dir, "landing_files")
    initial_star = read_star(spark, data_dir)
    records_df = parse_text_records(
        ensure_parallelism(files_df), dict.fromkeys([*LISTING_SCHEMA, "quartier"])
    ).filter(all_not_null("url"))
    listings_df = star.coerce_text_records(records_df).withColumns(
        {
            "batch_at": F.col("written_at"),
            "ingest_seq": F.col("record_no"),
            "date_scraping": parse_iso_date(F.col("date_scraping")),
        }
    )
    warehouse = Warehouse(
        spark, warehouse_path(resolve_output_dir(spark, out_dir)), initial_star
    )
    warehouse.load(
        materialize(listings_df), order=("batch_at", "file_path", "record_no")
    )
    return star.summarize_dimension_growth(initial_star, warehouse.read(), SOURCE)


def upsert_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new sources, types and cities from the raw listings into the dimensions, preserving existing IDs."""
    output_root = resolve_output_dir(spark, out_dir)
    existing_dimensions = read_dimensions(spark, data_dir)
    new_members = star.new_members(
        existing_dimensions,
        star.prepare_for_load(read_table(spark, data_dir, "raw_listings")),
    )

    def upsert_dimension(dimension: Dimension) -> DataFrame:
        updated_df = stage(
            existing_dimensions[dimension].unionByName(new_members[dimension]),
            f"{output_root}/dimensions/{dimension.table}.parquet",
        )
        existing_ids_df = existing_dimensions[dimension].select(
            F.col(dimension.key).alias("stored_id")
        )
        return updated_df.join(
            existing_ids_df, F.col(dimension.key) == F.col("stored_id"), "left"
        ).select(
            F.lit(dimension.table).alias("dimension"),
            F.col(dimension.members[0]).alias("member"),
            (F.col("quartier") if "quartier" in dimension.members else F.lit("")).alias(
                "quartier"
            ),
            "stored_id",
            F.col(dimension.key).alias("member_id"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark,
            *(
                partial(upsert_dimension, dimension)
                for dimension in existing_dimensions
            ),
        ),
    )


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the key and length constraints, which Parquet does not enforce."""
    return quality.audit_constraints(
        read_star(spark, data_dir), read_table(spark, data_dir, "raw_listings")
    )


def _denormalize_facts(star_schema: Star) -> DataFrame:
    listings_df = star_schema.listings().withColumnRenamed("source", "site_source")
    fact_columns = (
        "id_annonce",
        "titre",
        "prix",
        "surface_m2",
        "nb_chambres",
        "nb_salles_bain",
        "etage",
        *AMENITY_FLAGS,
    )
    dimension_columns = ("ville", "quartier", "type_bien", "site_source")
    return listings_df.select(
        "url",
        "id",
        *fact_columns,
        "description",
        "date_scraping",
        *dimension_columns,
        "created_at",
        "updated_at",
    )


def _load_raw_listings(spark: SparkSession, data_dir: str, out_dir: str | None) -> Star:
    warehouse = Warehouse(
        spark,
        warehouse_path(resolve_output_dir(spark, out_dir)),
        read_star(spark, data_dir),
    )
    warehouse.load(materialize(clean_rows(spark, data_dir)))
    return warehouse.read()
