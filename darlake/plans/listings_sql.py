"""DuckDB reference queries for the jobs in ``listings``."""

from darlake.plans.inputs_sql import CLEAN_CTE, RAW_CTE

WRITE_RAW_BATCHES = f"WITH {RAW_CTE} FROM raw"

COMBINE_LISTINGS = f"WITH {CLEAN_CTE} FROM clean"

VALIDATE_BATCHES = f"""
WITH {RAW_CTE},
expected AS (SELECT batch_at, unnest(['portal_a', 'portal_b']) AS source FROM (SELECT DISTINCT batch_at FROM raw))
SELECT batch_at, source, count(ingest_seq) AS nb_annonces, count(prix) AS avec_prix,
       100 * avec_prix / nullif(nb_annonces, 0) AS pct_prix,
       nb_annonces = 0 AS warn_missing,
       nb_annonces BETWEEN 1 AND 9 AS warn_few_rows,
       coalesce(pct_prix < 50, false) AS warn_few_prices
FROM expected LEFT JOIN raw USING (batch_at, source)
GROUP BY batch_at, source
"""

MISSING_PROFILE = f"""
WITH {RAW_CTE},
gaps AS (SELECT count(*) - count(COLUMNS(* EXCLUDE (ingest_seq, batch_at))) FROM raw)
SELECT column_name, nb_missing,
       round_even(1000 * nb_missing / (SELECT count(*) FROM raw), 0) / 10 AS pct_missing,
       row_number() OVER (ORDER BY nb_missing DESC, column_name)::INT AS rank_no
FROM (UNPIVOT gaps ON COLUMNS(*) INTO NAME column_name VALUE nb_missing)
WHERE nb_missing > 0
"""

EXTRACTION_YIELD = f"""
WITH {RAW_CTE},
labelled AS (
    SELECT source, prix, unnest(['total', 'type_bien', 'ville']) AS axis, unnest(['total', type_bien, ville]) AS label
    FROM raw
)
SELECT source, axis, label, count(*) AS nb_annonces, count(prix) AS avec_prix, nb_annonces - avec_prix AS sans_prix,
       avg(prix) AS prix_moyen, median(prix) AS prix_median, min(prix) AS prix_min, max(prix) AS prix_max
FROM labelled WHERE label IS NOT NULL GROUP BY source, axis, label
"""

DEDUP_LISTINGS = f"""
WITH {RAW_CTE}
SELECT ingest_seq, titre, ville, source, url, prix, count(*) OVER (PARTITION BY titre, ville) AS nb_copies
FROM raw QUALIFY row_number() OVER (PARTITION BY titre, ville ORDER BY source, batch_at, ingest_seq) = 1
"""

UNSEEN_LISTINGS = """
SELECT DISTINCT ingest_seq, batch_at, url, source
FROM raw_listings AS listing
WHERE url NOT IN (SELECT url FROM fact_annonces)
  AND NOT EXISTS (FROM raw_listings AS other WHERE other.url = listing.url AND other.batch_at < listing.batch_at)
"""

SNAPSHOT_PREVIEW = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY source, ville, prix NULLS LAST, ingest_seq) AS rank_no,
       ingest_seq, source, ville, prix, surface_m2, type_bien, url
FROM clean QUALIFY rank_no <= 10 OR rank_no > count(*) OVER () - 5
"""

DAILY_STATS_REPORT = f"""
WITH {CLEAN_CTE},
types AS (
    SELECT batch_at, list(struct_pack(name, nb) ORDER BY nb DESC, name) AS types_biens
    FROM (SELECT batch_at, type_bien AS name, count(*) AS nb FROM clean GROUP BY ALL) GROUP BY ALL
),
cities AS (
    SELECT batch_at, list(struct_pack(name, nb) ORDER BY nb DESC, name)[:5] AS villes_top5
    FROM (SELECT batch_at, ville AS name, count(*) AS nb FROM clean GROUP BY ALL) GROUP BY ALL
)
SELECT batch_at, count(*) AS total_annonces,
       count(*) FILTER (source = 'portal_a') AS nb_portal_a, count(*) FILTER (source = 'portal_b') AS nb_portal_b,
       types_biens, villes_top5, avg(prix) AS prix_moyen, median(prix) AS prix_median,
       batch_at = max(batch_at) OVER (PARTITION BY batch_at::DATE) AS is_day_report
FROM clean JOIN types USING (batch_at) JOIN cities USING (batch_at)
GROUP BY batch_at, types_biens, villes_top5
"""
