"""DuckDB reference queries for the ``exploration`` jobs."""

from darlake.plans.inputs_sql import (
    CLEAN_CTE,
    FLAG_SUM,
    FLAGS,
    STORED_CTE,
    histogram_cte,
)

_NUMERIC_VALUES_CTE = f"""
numbers AS (
    FROM (
        SELECT id, prix::DOUBLE AS prix, surface_m2::DOUBLE AS surface_m2, {FLAGS},
               if(surface_m2 > 0, prix / surface_m2, NULL) AS prix_m2, {FLAG_SUM} AS score_equipements
        FROM fact_annonces
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
)"""

_SUMMARY_SELECT = """
SELECT count(*) AS total_annonces, count(DISTINCT ville) AS nb_villes, count(DISTINCT source) AS nb_sources,
       count(DISTINCT type_bien) AS nb_types, count(DISTINCT date_scraping) AS nb_dates,
       avg(prix) AS prix_moyen, median(prix) AS prix_median, min(prix) AS prix_min, max(prix) AS prix_max,
       avg(surface_m2) AS surface_moy, median(surface_m2) AS surface_median,
       avg(prix_m2) AS prix_m2_moy, median(prix_m2) AS prix_m2_median,
       100 * count(prix) / nullif(count(*), 0) AS pct_prix,
       100 * count(surface_m2) / nullif(count(*), 0) AS pct_surface
FROM clean"""

EXPLORE_MARKET = f"WITH {CLEAN_CTE} {_SUMMARY_SELECT}"

LATEST_SNAPSHOT_SUMMARY = (
    f"{EXPLORE_MARKET} WHERE batch_at = (SELECT max(batch_at) FROM raw_listings)"
)

VALUE_SHARES = f"""
WITH {CLEAN_CTE}
SELECT axis, label, count(*) AS nb_annonces, 100 * count(*) / (SELECT count(*) FROM clean) AS pct,
       row_number() OVER (PARTITION BY axis ORDER BY nb_annonces DESC, label)::INT AS rank_no
FROM clean UNPIVOT (label FOR axis IN (source, type_bien)) GROUP BY axis, label
"""

TOP_CITIES = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, ville)::INT AS rank_no, ville, count(*) AS nb_annonces
FROM clean GROUP BY ville QUALIFY rank_no <= 10
"""

SEGMENT_PROFILES = f"""
WITH {CLEAN_CTE}
SELECT axis, label, count(id_annonce) AS nb_annonces,
       round_even(avg(prix), 0) AS prix_moyen, round_even(median(prix), 0) AS prix_median,
       round_even(avg(surface_m2), 0) AS surface_moy, round_even(avg(prix_m2::DECIMAL(18, 2)), 0) AS prix_m2_moy
FROM clean UNPIVOT (label FOR axis IN (source, type_bien, ville))
WHERE axis <> 'ville' OR prix IS NOT NULL GROUP BY axis, label
"""

AMENITY_PROFILE = f"""
WITH {CLEAN_CTE}
SELECT amenity, count(flag) AS nb_known, 100 * avg(flag) AS pct, avg(score_equipements) AS score_moyen
FROM clean UNPIVOT INCLUDE NULLS (flag FOR amenity IN ({FLAGS})) GROUP BY amenity
"""

PRICE_BY_SCORE = f"""
WITH {CLEAN_CTE}
SELECT score_equipements, count(*) AS nb_annonces, round_even(avg(prix), 0) AS prix_moyen
FROM clean WHERE prix IS NOT NULL AND score_equipements IS NOT NULL GROUP BY score_equipements
"""

HISTOGRAMS = f"""
WITH {CLEAN_CTE},
series AS (
    SELECT column_name, if(column_name = 'prix', 30, 25) AS bins, value
    FROM clean UNPIVOT (value FOR column_name IN (prix, surface_m2, prix_m2))
),
{histogram_cte("column_name")}
SELECT * EXCLUDE (series_mean, series_std) FROM histogram
"""

PRICE_SURFACE_TREND = f"""
WITH {CLEAN_CTE},
fits AS (
    SELECT coalesce(type_bien, 'all') AS type_bien, count(*) AS nb_annonces,
           count(*) >= 3 AND min(surface_m2) < max(surface_m2) AS has_line, min(prix) < max(prix) AS varies,
           regr_slope(prix, surface_m2) AS a, regr_intercept(prix, surface_m2) AS b, corr(prix, surface_m2) AS r
    FROM clean WHERE prix IS NOT NULL AND surface_m2 IS NOT NULL GROUP BY ROLLUP (clean.type_bien)
)
SELECT type_bien, nb_annonces, if(has_line, a, NULL) AS slope, if(has_line, b, NULL) AS intercept,
       if(has_line AND varies, r, NULL) AS correlation, correlation * correlation AS r2
FROM fits
"""

DESCRIBE_NUMERIC = f"""
WITH {_NUMERIC_VALUES_CTE}
SELECT column_name, count(value) AS nb_values, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM numbers GROUP BY column_name
"""

CORRELATION_MATRIX = f"""
WITH {_NUMERIC_VALUES_CTE}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS nb_pairs,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM numbers AS a JOIN numbers AS b USING (id) GROUP BY ALL
"""

BOX_STATS = f"""
WITH {STORED_CTE},
series AS (
    SELECT 'prix' AS measure, site_source AS label, prix::DOUBLE AS value FROM stored
    UNION ALL SELECT 'surface_m2', type_bien, surface_m2::DOUBLE FROM stored
),
boxes AS (
    SELECT measure, label, count(*) AS nb_values,
           quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM series WHERE label IS NOT NULL AND value IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes JOIN series USING (measure, label)
)
SELECT measure, label, nb_values, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS nb_outliers
FROM placed GROUP BY ALL
"""
