"""DuckDB reference queries for the jobs in ``loading``. New IDs are omitted because any unused ID is valid."""

from darlake.plans.dashboard_sql import market_summary_sql
from darlake.plans.inputs_sql import CLEAN_CTE, FILLED_FLAGS, FLAGS, RAW_CTE, STORED_CTE


def upsert_cte(source_table: str, order: str = "batch_at, source, ingest_seq") -> str:
    """Build the CTEs for ``loaded``, the denormalized facts after upserting ``source_table`` into ``stored``."""
    return f"""
sightings AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY {order}) AS place, count(*) OVER (PARTITION BY url) AS seen
    FROM {source_table}
),
described AS (
    SELECT url, id_annonce, titre, prix, surface_m2, nb_chambres, nb_salles_bain, etage, {FLAGS},
           description, date_scraping, ville, quartier, type_bien, site_source, created_at, updated_at
    FROM stored
    UNION ALL
    SELECT url, id_annonce, titre, NULL, NULL, nb_chambres, nb_salles_bain, etage, {FILLED_FLAGS},
           description, date_scraping, ville, 'Inconnu', type_bien, source, batch_at, NULL
    FROM sightings ANTI JOIN stored USING (url) WHERE place = 1
),
loaded AS (
    SELECT described.* REPLACE (
               if(latest.url IS NULL, described.prix, try_cast(latest.prix AS DECIMAL(18, 2))) AS prix,
               if(latest.url IS NULL, described.surface_m2, latest.surface_m2::DECIMAL(18, 2)) AS surface_m2,
               coalesce(latest.batch_at, updated_at) AS updated_at)
    FROM described LEFT JOIN (FROM sightings WHERE place = seen) AS latest ON latest.url = described.url
)"""


LOADED_FACTS_WITHOUT_IDS = (
    f"WITH {CLEAN_CTE}, {STORED_CTE}, {upsert_cte('clean')} FROM loaded"
)

FACTS_AFTER_NEWEST_BATCH_WITHOUT_IDS = f"""
WITH {CLEAN_CTE}, {STORED_CTE}, newest AS (FROM clean WHERE batch_at = (SELECT max(batch_at) FROM raw_listings)),
{upsert_cte("newest")} FROM loaded
"""

REFRESHED_MARKET_SUMMARY = f"""
WITH {CLEAN_CTE}, {STORED_CTE}, {upsert_cte("clean")}
SELECT 'before' AS stage, * FROM ({market_summary_sql("stored")})
UNION ALL SELECT 'after', * FROM ({market_summary_sql("loaded")})
"""

COMBINE_AND_LOAD_ALL_TYPES = f"""
WITH {CLEAN_CTE}, {STORED_CTE},
typed AS (
    SELECT * REPLACE (coalesce(upper(type_bien[1]) || lower(type_bien[2:]), 'Appartement') AS type_bien) FROM plausible
),
{upsert_cte("typed")},
members AS (SELECT type_bien FROM dim_type_bien UNION SELECT type_bien FROM typed)
SELECT type_bien, type_bien NOT IN (SELECT type_bien FROM dim_type_bien) AS is_new, count(url) AS nb_annonces,
       count(url) FILTER (url NOT IN (SELECT url FROM fact_annonces)) AS inserted, avg(prix) AS prix_moyen
FROM members LEFT JOIN loaded USING (type_bien) GROUP BY type_bien
"""

MEMBERS_WITHOUT_NEW_IDS = f"""
WITH {RAW_CTE},
members (dimension, member, quartier, stored_id) AS (
    SELECT 'dim_localisation', ville, quartier, id_loc FROM dim_localisation
    UNION ALL SELECT 'dim_type_bien', type_bien, '', id_type FROM dim_type_bien
    UNION ALL SELECT 'dim_source', site_source, '', id_source FROM dim_source
    UNION ALL SELECT 'dim_localisation', coalesce(ville, 'Inconnu'), 'Inconnu', NULL FROM raw
    UNION ALL SELECT 'dim_type_bien', coalesce(type_bien, 'Appartement'), '', NULL FROM raw
    UNION ALL SELECT 'dim_source', source, '', NULL FROM raw
)
SELECT dimension, member, quartier, max(stored_id) AS stored_id FROM members GROUP BY ALL
"""

AUDIT_CONSTRAINTS = """
WITH cells AS (
    SELECT 'fact_annonces' AS table_name, * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM fact_annonces) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_localisation', * FROM (
        SELECT COLUMNS(*)::VARCHAR, (ville, quartier)::VARCHAR AS "ville,quartier" FROM dim_localisation
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_type_bien', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM dim_type_bien) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_source', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM dim_source) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_listings', * FROM (
        SELECT COLUMNS(*)::VARCHAR, (batch_at, url)::VARCHAR AS "batch_at,url" FROM raw_listings
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
marked AS (
    SELECT *, table_name || '.' || column_name IN (
               'fact_annonces.id', 'fact_annonces.url', 'dim_localisation.id_loc', 'dim_type_bien.id_type',
               'dim_type_bien.type_bien', 'dim_source.id_source', 'dim_source.site_source') AS is_key
    FROM cells
),
limits (column_name, longest) AS (
    VALUES ('id_annonce', 100), ('nb_chambres', 20), ('nb_salles_bain', 20), ('etage', 50), ('ville', 100),
           ('quartier', 150), ('type_bien', 50), ('site_source', 50), ('source', 50)
)
SELECT table_name, 'not_null' AS rule, column_name, count(*) - count(cell) AS violations
FROM marked WHERE is_key OR (table_name, column_name) = ('dim_localisation', 'ville') GROUP BY ALL
UNION ALL
SELECT table_name, 'unique', column_name, count(cell) - count(DISTINCT cell)
FROM marked WHERE is_key OR column_name LIKE '%,%' GROUP BY ALL
UNION ALL
SELECT table_name, 'length', column_name, count(*) FILTER (length(cell) > longest)
FROM marked JOIN limits USING (column_name) GROUP BY ALL
UNION ALL
SELECT fact.table_name, 'reference', column_name, count(cell) FILTER (member.table_name IS NULL)
FROM marked AS fact LEFT JOIN (FROM marked WHERE is_key) AS member USING (column_name, cell)
WHERE fact.table_name = 'fact_annonces' AND column_name IN ('id_loc', 'id_type', 'id_source') GROUP BY ALL
"""
