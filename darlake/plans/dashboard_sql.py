"""DuckDB reference queries for the ``dashboard`` jobs."""

from darlake.plans.inputs_sql import (
    CLEAN_CTE,
    FILLED_FLAGS,
    FLAG_SUM,
    FLAGS,
    STORED_CTE,
)

_MEAN_PRICE = "round(avg(prix))"
_MEDIAN_PRICE = "round(median(prix::DOUBLE))"
_MEAN_SURFACE = "round(sum(surface_m2) * 10 / count(surface_m2)) / 10"
_MEAN_UNIT_PRICE = "round(round(avg(prix / nullif(surface_m2, 0)), 8))"
_PRICE_FIGURES = f"""{_MEAN_PRICE} AS prix_moyen, {_MEDIAN_PRICE} AS prix_median,
       round(min(prix))::DOUBLE AS prix_min, round(max(prix))::DOUBLE AS prix_max"""

# DuckDB divides decimals as doubles, so use integer division on cents to get exact results.
_PRICE_CENTS = "(prix::DECIMAL(30, 2) * 100)::HUGEINT"
_SURFACE_CENTS = "(surface_m2::DECIMAL(30, 2) * 100)::HUGEINT"
_UNIT_PRICE_CENTS = f"if(surface_m2 > 0, (200 * {_PRICE_CENTS} + {_SURFACE_CENTS}) // (2 * {_SURFACE_CENTS}), NULL)"


def market_summary_sql(listings: str) -> str:
    """Build the one-row market summary query for a table of denormalized listings."""
    return f"""
SELECT count(*) AS total_annonces, count(DISTINCT ville) AS nb_villes, count(DISTINCT site_source) AS nb_sources,
       {_PRICE_FIGURES}, {_MEAN_SURFACE} AS surface_moy_m2, {_MEAN_UNIT_PRICE} AS prix_moy_par_m2,
       max(date_scraping) AS derniere_maj
FROM {listings} WHERE prix > 0"""


def city_prices_sql(listings: str) -> str:
    return f"""
SELECT ville, count(*) AS nb_annonces, {_PRICE_FIGURES},
       {_MEAN_SURFACE} AS surface_moy, {_MEAN_UNIT_PRICE} AS prix_m2_moy,
       row_number() OVER (ORDER BY prix_moyen DESC, ville)::INT AS rank_no
FROM {listings} WHERE prix IS NOT NULL AND ville IS NOT NULL GROUP BY ville"""


MARKET_SUMMARY = f"WITH {STORED_CTE} {market_summary_sql('stored')}"

PRICE_BY_CITY = f"WITH {STORED_CTE} {city_prices_sql('stored')}"

CLEAN_CITY_PRICES = f"WITH {CLEAN_CTE} {city_prices_sql('clean')}"

PRICE_BY_TYPE = f"""
SELECT type_bien, count(*) AS nb_annonces, {_MEAN_PRICE} AS prix_moyen,
       {_MEAN_SURFACE} AS surface_moy, {_MEAN_UNIT_PRICE} AS prix_m2_moy,
       sum(parking)::BIGINT AS avec_parking, sum(ascenseur)::BIGINT AS avec_ascenseur,
       sum(piscine)::BIGINT AS avec_piscine,
       row_number() OVER (ORDER BY nb_annonces DESC, type_bien)::INT AS rank_no
FROM fact_annonces JOIN dim_type_bien USING (id_type) WHERE prix IS NOT NULL GROUP BY type_bien
"""

COMPARE_SOURCES = f"""
WITH {STORED_CTE}
SELECT source, count(*) AS nb_annonces, {_MEAN_PRICE} AS prix_moyen, {_MEDIAN_PRICE} AS prix_median,
       {_MEAN_SURFACE} AS surface_moy, count(prix) AS avec_prix, count(*) FILTER (parking = 1) AS avec_parking,
       row_number() OVER (ORDER BY nb_annonces DESC, source NULLS LAST)::INT AS rank_no
FROM stored GROUP BY source
"""

DAILY_VOLUME = f"""
WITH {STORED_CTE}
SELECT date_scraping, source, count(*) AS nb_annonces, {_MEAN_PRICE} AS prix_moyen,
       row_number() OVER (ORDER BY date_scraping DESC NULLS FIRST, source NULLS LAST)::INT AS rank_no
FROM stored GROUP BY date_scraping, source
"""

AMENITY_RATES = r"""
SELECT round(avg(COLUMNS('parking|ascenseur|balcon|piscine|jardin') * 1000)) / 10 AS "pct_\0" FROM fact_annonces
"""

PARKING_PREMIUM = f"""
SELECT if(parking = 1, 'Avec parking', 'Sans parking') AS statut, count(*) AS nb, {_MEAN_PRICE} AS prix_moyen
FROM fact_annonces WHERE prix IS NOT NULL GROUP BY parking
"""

PRICE_BANDS = f"""
WITH banded AS (
    SELECT prix, len([cut FOR cut IN [500000, 1000000, 2000000, 3000000, 5000000] IF cut <= prix]) + 1 AS band
    FROM fact_annonces WHERE prix IS NOT NULL
)
SELECT ['< 500k MAD', '500k - 1M MAD', '1M - 2M MAD', '2M - 3M MAD', '3M - 5M MAD', '> 5M MAD'][band] AS tranche_prix,
       count(*) AS nb_annonces, {_MEAN_PRICE} AS prix_moy_tranche, row_number() OVER (ORDER BY band)::INT AS rank_no
FROM banded GROUP BY band
"""

FACT_COUNTS = f"""
WITH {STORED_CTE}
SELECT false AS is_total, site_source, count(*) AS nb_annonces FROM stored GROUP BY site_source
UNION ALL SELECT true, NULL, count(*) FROM stored
"""

STAR_VIEW = f"""
WITH {STORED_CTE}
SELECT id, url, titre, prix, surface_m2, nb_chambres, nb_salles_bain, date_scraping, ville, quartier, type_bien,
       site_source, ({_UNIT_PRICE_CENTS}::DECIMAL(22, 0) * 0.01)::DECIMAL(20, 2) AS prix_m2,
       {FLAG_SUM} AS score_equipements
FROM (SELECT * REPLACE ({FILLED_FLAGS}) FROM stored)
"""

FLAT_VIEW = f"""
WITH {STORED_CTE}
SELECT ville, type_bien, source, prix, surface_m2,
       ((2 * {_PRICE_CENTS} + abs({_SURFACE_CENTS})) // nullif(2 * {_SURFACE_CENTS}, 0))::BIGINT AS prix_m2,
       {FLAGS}, {FLAG_SUM} AS score_equipements, date_scraping, created_at
FROM stored WHERE prix > 0
"""

DASHBOARD_MEASURES = f"""
SELECT max(date_scraping) AS as_of, count(*) AS total_annonces, avg({_UNIT_PRICE_CENTS}) / 100 AS prix_m2_moyen,
       count(*) FILTER (date_scraping >= (SELECT max(date_scraping) - 7 FROM fact_annonces)) AS nouvelles_7j,
       (SELECT max(r2_score) FROM model_metrics WHERE NOT isnan(r2_score)) AS best_r2
FROM fact_annonces
"""
