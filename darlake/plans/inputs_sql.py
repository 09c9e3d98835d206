"""Shared DuckDB SQL for the ``*_sql`` modules. Each ``*_CTE`` constant is a list of common table expressions."""

FLAGS = "parking, ascenseur, balcon, piscine, jardin"
FLAG_SUM = "parking + ascenseur + balcon + piscine + jardin"
FILLED_FLAGS = ", ".join(f"coalesce({flag}, 0) AS {flag}" for flag in FLAGS.split(", "))

RAW_CTE = f"""
raw AS (
    SELECT ingest_seq, batch_at, nullif(id_annonce, '') AS id_annonce, source,
           nullif(type_bien, '') AS type_bien, nullif(ville, '') AS ville,
           if(isnan(prix), NULL, prix) AS prix, if(isnan(surface_m2), NULL, surface_m2) AS surface_m2,
           nullif(nb_chambres, '') AS nb_chambres, nullif(nb_salles_bain, '') AS nb_salles_bain,
           nullif(etage, '') AS etage, {FLAGS}, nullif(titre, '') AS titre,
           nullif(description, '') AS description, url, date_scraping
    FROM raw_listings
)"""

CLEAN_CTE = f"""{RAW_CTE},
first_copies AS (
    FROM raw QUALIFY row_number() OVER (PARTITION BY batch_at, titre, ville ORDER BY source, ingest_seq) = 1
),
plausible AS (
    FROM first_copies
    WHERE (prix IS NOT NULL OR surface_m2 IS NOT NULL)
      AND coalesce(prix BETWEEN 50000 AND 50000000, true)
      AND coalesce(surface_m2 BETWEEN 10 AND 10000, true)
      AND ville IS NOT NULL
),
clean AS (
    SELECT * REPLACE (
               CASE WHEN lower(type_bien) IN ('villa', 'maison', 'riad', 'duplex')
                    THEN upper(type_bien[1]) || lower(type_bien[2:]) ELSE 'Appartement' END AS type_bien),
           round_even(prix * 100 / surface_m2, 0) / 100 AS prix_m2,
           {FLAG_SUM} AS score_equipements
    FROM plausible
)"""


def _title_case_sql(column: str) -> str:
    trimmed = rf"regexp_replace({column}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"
    tokens = rf"regexp_extract_all({trimmed}, '\pL+|\PL+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '') AS {column}"


def _first_number_sql(column: str) -> str:
    return rf"try_cast(translate(regexp_extract({column}, '\p{{Nd}}+'), '٠١٢٣٤٥٦٧٨٩', '0123456789') AS DOUBLE)"


ENGINEERED_CTE = f"""{CLEAN_CTE},
engineered AS (
    SELECT ingest_seq, batch_at, url,
           {_title_case_sql("type_bien")}, {_title_case_sql("ville")}, {_title_case_sql("source")},
           prix, surface_m2, prix_m2, {FLAGS}, {FLAG_SUM} AS score_equipements,
           {_first_number_sql("nb_chambres")} AS chambres_num,
           {_first_number_sql("etage")} AS etage_num,
           {_first_number_sql("nb_salles_bain")} AS salles_bain_num
    FROM (SELECT * REPLACE ({FILLED_FLAGS}) FROM clean)
    WHERE prix IS NOT NULL
)"""


def outlier_filter_ctes(input_table: str) -> str:
    """Build the ``fence_<column>`` (bounds) and ``within_<column>`` (inliers) CTEs for three chained IQR filters."""
    ctes = []
    for column in ("prix", "surface_m2", "prix_m2"):
        ctes.append(f"""
fence_{column} AS (
    SELECT quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.75) AS q3,
           q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence, count(*) AS rows_before
    FROM {input_table}
),
within_{column} AS (
    FROM {input_table}
    WHERE coalesce({column} BETWEEN (SELECT low_fence FROM fence_{column})
                                AND (SELECT high_fence FROM fence_{column}), true)
)""")
        input_table = f"within_{column}"
    return ",".join(ctes)


_NUMERIC_COLUMNS = (
    "surface_m2",
    "prix_m2",
    "chambres_num",
    "etage_num",
    "salles_bain_num",
)
_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, median({name}) OVER ()) AS {name}" for name in _NUMERIC_COLUMNS
)
_SCALED_COLUMNS = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}"
    for name in _NUMERIC_COLUMNS
)

PREPARED_CTE = f"""{ENGINEERED_CTE}, {outlier_filter_ctes("engineered")},
filled AS (SELECT * REPLACE ({_IMPUTED_COLUMNS}) FROM within_prix_m2 WHERE prix BETWEEN 100000 AND 20000000),
prepared AS (
    SELECT * EXCLUDE (batch_at, type_bien, ville, source) REPLACE ({_SCALED_COLUMNS}),
           (dense_rank() OVER (ORDER BY type_bien) - 1)::INT AS type_bien_enc,
           (dense_rank() OVER (ORDER BY ville) - 1)::INT AS ville_enc,
           (dense_rank() OVER (ORDER BY source) - 1)::INT AS source_enc
    FROM filled
)"""

STORED_CTE = """
stored AS (
    SELECT *, site_source AS source
    FROM fact_annonces
    LEFT JOIN dim_localisation USING (id_loc)
    LEFT JOIN dim_type_bien USING (id_type)
    LEFT JOIN dim_source USING (id_source)
)"""


def histogram_cte(keys: str) -> str:
    """Build the ``histogram`` CTE from a ``series`` table containing the grouping keys, ``bins`` and ``value``."""
    return f"""
ranges AS (
    SELECT {keys}, bins, avg(value) AS series_mean, stddev_samp(value) AS series_std,
           min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM series WHERE value IS NOT NULL GROUP BY {keys}, bins
),
edges AS (
    SELECT *, low + (high - low) * (bin_no - 1) / bins AS lower_edge, low + (high - low) * bin_no / bins AS upper_edge
    FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin_no FROM ranges)
),
histogram AS (
    SELECT {keys}, bin_no, lower_edge, upper_edge,
           count(*) FILTER (value >= lower_edge AND (value < upper_edge OR bin_no = bins)) AS nb_values,
           series_mean, series_std
    FROM edges JOIN series USING ({keys}, bins) GROUP BY ALL
)"""
