"""Schema definitions, as ordered mappings from column name to Spark SQL type.

Column names are French, like the listings: ``prix`` is the price in dirhams, ``ville`` the city,
``quartier`` the district, ``type_bien`` the property type, ``etage`` the floor, ``titre`` the title.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

PORTALS = ("portal_a", "portal_b")

# The amenity flags: parking, lift, balcony, pool and garden.
AMENITY_FLAGS = ("parking", "ascenseur", "balcon", "piscine", "jardin")

# Default values for a missing location or source, and for a missing property type.
UNKNOWN = "Inconnu"
DEFAULT_TYPE = "Appartement"

LISTING_SCHEMA: Schema = {
    "id_annonce": "string",
    "source": "string",
    "type_bien": "string",
    "ville": "string",
    "prix": "double",
    "surface_m2": "double",
    "nb_chambres": "string",
    "nb_salles_bain": "string",
    "etage": "string",
    **dict.fromkeys(AMENITY_FLAGS, "int"),
    "titre": "string",
    "description": "string",
    "url": "string",
    "date_scraping": "date",
}
DERIVED_SCHEMA: Schema = {"prix_m2": "double", "score_equipements": "int"}
RAW_LISTING_SCHEMA: Schema = {
    "ingest_seq": "bigint",
    "batch_at": "timestamp_ntz",
    **LISTING_SCHEMA,
}
CLEAN_LISTING_SCHEMA: Schema = {**RAW_LISTING_SCHEMA, **DERIVED_SCHEMA}
PAGE_LISTING_SCHEMA: Schema = {"page_id": "bigint", **LISTING_SCHEMA}
FILE_LISTING_SCHEMA: Schema = {
    "file_path": "string",
    "record_no": "bigint",
    **LISTING_SCHEMA,
}

FACT_SCHEMA: Schema = {
    "id": "bigint",
    "id_annonce": "string",
    "url": "string",
    "titre": "string",
    "prix": "decimal(18,2)",
    "surface_m2": "decimal(18,2)",
    "nb_chambres": "string",
    "nb_salles_bain": "string",
    "etage": "string",
    **dict.fromkeys(AMENITY_FLAGS, "int"),
    "description": "string",
    "date_scraping": "date",
    "id_loc": "bigint",
    "id_type": "bigint",
    "id_source": "bigint",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "raw_listings": RAW_LISTING_SCHEMA,
    "landing_files": {
        "file_path": "string",
        "source": "string",
        "written_at": "timestamp_ntz",
        "csv_text": "string",
        # Only required when files are split into multiple parts.
        "records_before": "bigint",
    },
    "detail_pages": {
        "page_id": "bigint",
        "url": "string",
        "html": "string",
        "source": "string",
        "fetched_at": "timestamp_ntz",
    },
    "result_pages": {
        "fetch_id": "bigint",
        "url": "string",
        "html": "string",
        "source": "string",
        "page_num": "bigint",
        "fetched_at": "timestamp_ntz",
    },
    "crawl_cursors": {"source": "string", "state_json": "string"},
    "fact_annonces": FACT_SCHEMA,
    "dim_localisation": {"id_loc": "bigint", "ville": "string", "quartier": "string"},
    "dim_type_bien": {"id_type": "bigint", "type_bien": "string"},
    "dim_source": {"id_source": "bigint", "site_source": "string"},
    "model_metrics": {
        "run_id": "bigint",
        "run_at": "timestamp_ntz",
        "modele": "string",
        "r2_score": "double",
        "rmse": "double",
        "mae": "double",
        "lignes_entrainement": "bigint",
        "mode_entrainement": "string",
    },
    "model_epochs": {
        "epoch_id": "bigint",
        "run_id": "bigint",
        "run_at": "timestamp_ntz",
        "modele": "string",
        "run_mode": "string",
        "epoch": "int",
        "n_trees": "int",
        "accuracy": "double",
        "loss": "double",
    },
    "predictions": {
        "prediction_id": "bigint",
        "run_id": "bigint",
        "predicted_at": "timestamp_ntz",
        "surface_m2": "double",
        "ville": "string",
        "type_bien": "string",
        "prix_reel": "double",
        "prix_predit": "double",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
