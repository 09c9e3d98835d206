"""DuckDB reference queries for the ``backfills`` jobs, whose output must match a single batch pass over all rows."""

from darlake.plans.inputs_sql import CLEAN_CTE, RAW_CTE, STORED_CTE
from darlake.plans.listings_sql import VALIDATE_BATCHES
from darlake.plans.loading_sql import upsert_cte

SCHEDULED_RUN = f"""
WITH {CLEAN_CTE},
checks AS (
    SELECT batch_at, max(nb_annonces) FILTER (source = 'portal_a') AS nb_portal_a,
           max(nb_annonces) FILTER (source = 'portal_b') AS nb_portal_b,
           sum(warn_missing::INT + warn_few_rows::INT + warn_few_prices::INT)::INT AS warnings
    FROM ({VALIDATE_BATCHES}) GROUP BY batch_at
),
sightings AS (
    SELECT batch_at, url,
           batch_at = min(batch_at) OVER (PARTITION BY url) AND url NOT IN (SELECT url FROM fact_annonces) AS is_new
    FROM clean
),
batches AS (
    SELECT checks.*, count(url) AS clean_rows, count(DISTINCT url) FILTER (is_new) AS inserted,
           count(DISTINCT url) FILTER (NOT is_new) AS updated
    FROM checks LEFT JOIN sightings USING (batch_at) GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM fact_annonces) + sum(inserted) OVER (ORDER BY batch_at)::BIGINT AS total_facts
FROM batches
"""

STREAM_UPSERT = f"""
WITH {RAW_CTE}, {STORED_CTE},
arrived AS (
    SELECT * REPLACE (if(surface_m2 <= 50000, surface_m2, NULL) AS surface_m2, coalesce(ville, 'Inconnu') AS ville,
                      coalesce(type_bien, 'Appartement') AS type_bien)
    FROM raw
),
{upsert_cte("arrived", order="batch_at, ingest_seq")}
SELECT url, titre, prix, surface_m2, ville, type_bien, site_source, created_at, updated_at FROM loaded
"""

STREAM_DAILY_VOLUME = f"""
WITH {RAW_CTE}
SELECT date_scraping, source, count(*) AS nb_annonces, round(avg(prix)) AS prix_moyen
FROM (SELECT DISTINCT * FROM raw) GROUP BY date_scraping, source
"""
