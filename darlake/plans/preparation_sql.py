"""DuckDB reference queries for the jobs in ``preparation``. Train/test split assignments are omitted."""

from darlake.plans.inputs_sql import (
    ENGINEERED_CTE,
    FLAGS,
    PREPARED_CTE,
    STORED_CTE,
    outlier_filter_ctes,
    histogram_cte,
)

ENGINEER_FEATURES = f"WITH {ENGINEERED_CTE} FROM engineered"

FEATURES_WITHOUT_SPLIT = f"""
WITH {PREPARED_CTE}
SELECT ingest_seq, url, prix, surface_m2, {FLAGS}, prix_m2, score_equipements,
       chambres_num, etage_num, salles_bain_num, type_bien_enc, ville_enc, source_enc
FROM prepared
"""

ROW_FUNNEL = f"""
WITH {PREPARED_CTE},
measured AS (FROM first_copies WHERE prix IS NOT NULL OR surface_m2 IS NOT NULL),
fair_price AS (FROM measured WHERE coalesce(prix BETWEEN 50000 AND 50000000, true)),
fair_surface AS (FROM fair_price WHERE coalesce(surface_m2 BETWEEN 10 AND 10000, true)),
steps (step_no, step, rows_after) AS (
    SELECT 0, NULL, count(*) FROM raw
    UNION ALL SELECT 1, 'duplicates', count(*) FROM first_copies
    UNION ALL SELECT 2, 'no_price_or_surface', count(*) FROM measured
    UNION ALL SELECT 3, 'price_range', count(*) FROM fair_price
    UNION ALL SELECT 4, 'surface_range', count(*) FROM fair_surface
    UNION ALL SELECT 5, 'no_city', count(*) FROM clean
    UNION ALL SELECT 6, 'no_price', count(*) FROM engineered
    UNION ALL SELECT 7, 'outlier_prix', count(*) FROM within_prix
    UNION ALL SELECT 8, 'outlier_surface_m2', count(*) FROM within_surface_m2
    UNION ALL SELECT 9, 'outlier_prix_m2', count(*) FROM within_prix_m2
    UNION ALL SELECT 10, 'label_range', count(*) FROM filled
)
SELECT step_no, step, rows_before, rows_after, rows_before - rows_after AS dropped,
       coalesce(100 * dropped / nullif(rows_before, 0), 0) AS pct_dropped
FROM (SELECT *, lag(rows_after) OVER (ORDER BY step_no) AS rows_before FROM steps) WHERE step_no > 0
"""

FEATURE_CORRELATIONS = f"""
WITH {PREPARED_CTE},
numbers AS (FROM prepared UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq, url)))))
SELECT a.column_name AS column_a, b.column_name AS column_b,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation,
       CASE WHEN column_a = 'prix'
            THEN row_number() OVER (PARTITION BY column_a ORDER BY correlation DESC NULLS LAST, column_b)::INT
       END AS target_rank
FROM numbers AS a JOIN numbers AS b USING (ingest_seq) WHERE column_a <> column_b GROUP BY column_a, column_b
"""

TARGET_SKEW = f"""
WITH {PREPARED_CTE}
SELECT count(*) AS nb_rows, avg(prix) AS prix_moyen, median(prix) AS prix_median, skewness(prix) AS skew_prix,
       skewness(ln(1 + prix) - ln(1 + (SELECT median(prix) FROM filled))) AS skew_log_prix,
       coalesce(abs(skew_prix) > 1, false) AS warn_skewed
FROM filled
"""

BEFORE_AFTER = f"""
WITH {PREPARED_CTE},
series (stage, column_name, bins, value) AS (
    SELECT 'before', 'prix', 30, prix FROM clean
    UNION ALL SELECT 'before', 'surface_m2', 30, surface_m2 FROM clean
    UNION ALL SELECT 'after', 'surface_m2', 30, surface_m2 FROM filled
    UNION ALL SELECT 'after', 'prix', 25, prix FROM filled
    UNION ALL SELECT 'after', 'log_prix', 25, ln(1 + prix) FROM filled
),
{histogram_cte("stage, column_name")}
SELECT * EXCLUDE (series_std) FROM histogram
"""

OUTLIER_FENCES = f"""
WITH priced AS (
    SELECT prix, surface_m2, if(surface_m2 > 0, round_even(prix * 100 / surface_m2, 0) / 100, NULL) AS prix_m2
    FROM (SELECT prix::DOUBLE AS prix, surface_m2::DOUBLE AS surface_m2 FROM fact_annonces) WHERE prix IS NOT NULL
),
{outlier_filter_ctes("priced")}
SELECT 1 AS pass_no, 'prix' AS column_name, *, (SELECT count(*) FROM within_prix) AS rows_after FROM fence_prix
UNION ALL SELECT 2, 'surface_m2', *, (SELECT count(*) FROM within_surface_m2) FROM fence_surface_m2
UNION ALL SELECT 3, 'prix_m2', *, (SELECT count(*) FROM within_prix_m2) FROM fence_prix_m2
"""


def _impute_mode_sql(column: str) -> str:
    mode_query = f"SELECT {column} FROM priced GROUP BY 1 ORDER BY count({column}) DESC, 1 LIMIT 1"
    return f"coalesce({column}, ({mode_query})) AS {column}"


IMPUTE_GAPS = f"""
WITH {STORED_CTE},
priced AS (
    SELECT id, type_bien, ville, source, surface_m2::DOUBLE AS surface_m2,
           if(surface_m2 > 0, prix / surface_m2, NULL) AS prix_m2
    FROM stored WHERE prix IS NOT NULL
)
SELECT id, {_impute_mode_sql("type_bien")}, {_impute_mode_sql("ville")}, {_impute_mode_sql("source")},
       coalesce(surface_m2, median(surface_m2) OVER ()) AS surface_m2,
       coalesce(prix_m2, median(prix_m2) OVER ()) AS prix_m2,
       (5 - list_count([type_bien, ville, source]) - list_count([surface_m2, prix_m2]))::INT AS nb_filled
FROM priced
"""

CATEGORY_CODES = f"""
WITH {STORED_CTE}
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS code, label,
       count(*) AS nb_annonces
FROM stored UNPIVOT (label FOR column_name IN (type_bien, ville, source)) GROUP BY column_name, label
"""
