"""Market reports and dashboard views over denormalized listings (``Star.listings()`` or cleaned listings).

Prices are rounded half-up to whole dirhams; surface areas and percentages to one decimal place.
The mean price per square metre is the mean of the per-listing ratios, not a ratio of sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darlake.functions.listing import amenity_score, unit_price
from darlake.functions.numbers import nan_to_null, round_half_up
from darlake.functions.predicates import all_not_null
from darlake.operators.aggregates import aggregate_with_medians, aggregate_with_total
from darlake.operators.ordering import with_report_rank, with_row_number
from darlake.operators.quantiles import QUARTILES, column_medians
from darlake.schema import AMENITY_FLAGS

# Exclusive upper bound of each price band.
PRICE_BANDS = {
    "< 500k MAD": 500_000,
    "500k - 1M MAD": 1_000_000,
    "1M - 2M MAD": 2_000_000,
    "2M - 3M MAD": 3_000_000,
    "3M - 5M MAD": 5_000_000,
    "> 5M MAD": float("inf"),
}

_PRICE_MEDIAN_SPEC = {"prix_median": "prix"}
_PRICE_STAT_COLUMNS = ("prix_moyen", "prix_median", "prix_min", "prix_max")


def market_summary(listings: DataFrame) -> DataFrame:
    """Return a single-row market summary of listings with a positive price."""
    priced = _cast_measures_to_double(listings.filter(F.col("prix") > 0)).withColumn(
        "prix_m2", F.try_divide("prix", "surface_m2")
    )
    mean_columns = ("prix", "surface_m2", "prix_m2")
    # Each distinct count duplicates its input rows, so pre-aggregate to keep that input small.
    segments = priced.groupBy("ville", "source").agg(
        *(F.sum(name).alias(f"sum_{name}") for name in mean_columns),
        *(F.count(name).alias(f"nb_{name}") for name in mean_columns),
        F.min("prix").alias("prix_min"),
        F.max("prix").alias("prix_max"),
        F.max("date_scraping").alias("date_scraping"),
    )

    def rounded_mean(name: str, scale: int = 0) -> Column:
        return round_half_up(
            F.try_divide(F.sum(f"sum_{name}"), F.sum(f"nb_{name}")), scale
        )

    median = F.lit(column_medians(priced, ["prix"]).get("prix")).cast("double")
    return segments.agg(
        F.zeroifnull(F.sum("nb_prix")).alias("total_annonces"),
        F.count_distinct("ville").alias("nb_villes"),
        F.count_distinct("source").alias("nb_sources"),
        rounded_mean("prix").alias("prix_moyen"),
        round_half_up(median).alias("prix_median"),
        F.round(F.min("prix_min")).alias("prix_min"),
        F.round(F.max("prix_max")).alias("prix_max"),
        rounded_mean("surface_m2", 1).alias("surface_moy_m2"),
        rounded_mean("prix_m2").alias("prix_moy_par_m2"),
        F.max("date_scraping").alias("derniere_maj"),
    )


def price_by_city(listings: DataFrame) -> DataFrame:
    """Return price statistics per city for priced listings, ranked by descending mean price."""
    city_stats = _with_median_price(
        listings.filter(all_not_null("prix", "ville")),
        ["ville"],
        nb_annonces=F.count("*"),
        **_price_aggregates(),
        surface_moy=_mean_surface(),
        prix_m2_moy=_mean_unit_price(),
    )
    ranked = with_row_number(city_stats, [F.desc("prix_moyen"), "ville"], "rank_no")
    return ranked.select(
        "ville",
        "nb_annonces",
        *_PRICE_STAT_COLUMNS,
        "surface_moy",
        "prix_m2_moy",
        F.col("rank_no").cast("int"),
    )


def approx_city_prices(listings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate price quartiles per city in one pass, with relative rank error at most ``1 / accuracy``."""
    by_city = _cast_measures_to_double(
        listings.filter(all_not_null("prix", "ville"))
    ).groupBy("ville")
    city_stats = by_city.agg(
        F.count("*").alias("nb_annonces"),
        F.avg("prix").alias("prix_moyen"),
        F.percentile_approx("prix", list(QUARTILES.values()), accuracy).alias(
            "quartiles"
        ),
    )
    quartile_columns = {
        f"prix_{name}": F.col("quartiles")[index]
        for index, name in enumerate(QUARTILES)
    }
    return city_stats.withColumns(quartile_columns).drop("quartiles")


def price_by_type(listings: DataFrame) -> DataFrame:
    """Aggregate price, area and amenities of priced listings per property type, ranked by descending count."""
    by_type = _cast_measures_to_double(
        listings.filter(all_not_null("prix", "type_bien"))
    ).groupBy("type_bien")
    report = by_type.agg(
        F.count("*").alias("nb_annonces"),
        _mean_price().alias("prix_moyen"),
        _mean_surface().alias("surface_moy"),
        _mean_unit_price().alias("prix_m2_moy"),
        *(
            F.sum(flag).alias(f"avec_{flag}")
            for flag in ("parking", "ascenseur", "piscine")
        ),
    )
    return with_report_rank(report, [F.desc("nb_annonces"), "type_bien"])


def compare_sources(listings: DataFrame) -> DataFrame:
    """Return volume, prices and price coverage per portal, ranked by descending volume."""
    source_stats = _with_median_price(
        listings,
        ["source"],
        nb_annonces=F.count("*"),
        prix_moyen=_mean_price(),
        surface_moy=_mean_surface(),
        avec_prix=F.count("prix"),
        avec_parking=F.count_if(F.col("parking") == 1),
    )
    report = source_stats.select(
        "source",
        "nb_annonces",
        "prix_moyen",
        "prix_median",
        "surface_moy",
        "avec_prix",
        "avec_parking",
    )
    return with_report_rank(report, [F.desc("nb_annonces"), F.asc_nulls_last("source")])


def aggregate_daily_totals(listings: DataFrame) -> DataFrame:
    """Return listing count and mean price per scrape date and portal, for batch or streaming input."""
    by_date_and_source = _cast_measures_to_double(listings).groupBy(
        "date_scraping", "source"
    )
    return by_date_and_source.agg(
        F.count("*").alias("nb_annonces"), _mean_price().alias("prix_moyen")
    )


def daily_volume(listings: DataFrame) -> DataFrame:
    """Return the daily totals, ranked by descending scrape date."""
    return with_report_rank(
        aggregate_daily_totals(listings),
        [F.desc_nulls_first("date_scraping"), F.asc_nulls_last("source")],
    )


def amenity_rates(listings: DataFrame) -> DataFrame:
    """Return the percentage of listings with each amenity, ignoring null flags."""
    return listings.agg(
        *(
            round_half_up(F.avg(flag) * 100, 1).alias(f"pct_{flag}")
            for flag in AMENITY_FLAGS
        )
    )


def parking_premium(listings: DataFrame) -> DataFrame:
    """Return the mean price with and without parking. Null flags produce a second "Sans parking" row."""
    by_parking = _cast_measures_to_double(
        listings.filter(all_not_null("prix"))
    ).groupBy("parking")
    label = F.when(F.col("parking") == 1, "Avec parking").otherwise("Sans parking")
    totals = by_parking.agg(F.count("*").alias("nb"), _mean_price().alias("prix_moyen"))
    return totals.select(label.alias("statut"), "nb", "prix_moyen")


def price_bands(listings: DataFrame) -> DataFrame:
    """Aggregate priced listings per price band, ranked by ascending price. Empty bands are omitted."""
    band = F.coalesce(
        *(
            F.when(F.col("prix") < upper_bound, name)
            for name, upper_bound in PRICE_BANDS.items()
        )
    )
    by_band = _cast_measures_to_double(listings.filter(all_not_null("prix"))).groupBy(
        band.alias("tranche_prix")
    )
    report = by_band.agg(
        F.count("*").alias("nb_annonces"),
        _mean_price().alias("prix_moy_tranche"),
        F.min("prix").alias("lowest"),
    )
    return with_report_rank(report, ["lowest"]).drop("lowest")


def count_facts(listings: DataFrame) -> DataFrame:
    """Count listings per portal and in total."""
    return aggregate_with_total(
        listings.select(F.col("source").alias("site_source")), "site_source"
    )


def star_view(listings: DataFrame) -> DataFrame:
    """Return each fact with its dimension attributes, price per square metre and amenity score."""
    return listings.select(
        "id",
        "url",
        "titre",
        "prix",
        "surface_m2",
        "nb_chambres",
        "nb_salles_bain",
        "date_scraping",
        "ville",
        "quartier",
        "type_bien",
        F.col("source").alias("site_source"),
        _unit_price_as_decimal().alias("prix_m2"),
        amenity_score(null_as_zero=True).alias("score_equipements"),
    )


def flat_view(listings: DataFrame) -> DataFrame:
    """Return facts with a positive price, their amenity flags and price per square metre in whole dirhams."""
    return listings.filter(F.col("prix") > 0).select(
        "ville",
        "type_bien",
        "source",
        "prix",
        "surface_m2",
        F.round(F.try_divide("prix", "surface_m2")).cast("bigint").alias("prix_m2"),
        *AMENITY_FLAGS,
        amenity_score().alias("score_equipements"),
        "date_scraping",
        "created_at",
    )


def compute_dashboard_measures(
    facts: DataFrame, model_metrics: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Return the dashboard KPIs as a single row. ``as_of`` defaults to the latest scrape date."""
    if as_of is None:
        as_of = facts.agg(F.max("date_scraping")).scalar()
    best_r2 = model_metrics.agg(F.max(nan_to_null(F.col("r2_score")))).scalar()
    totals = facts.withColumn(
        "is_recent", F.col("date_scraping") >= F.date_sub(as_of, 7)
    ).agg(
        F.count("*").alias("total_annonces"),
        F.avg(_unit_price_as_decimal().cast("double")).alias("prix_m2_moyen"),
        F.count_if("is_recent").alias("nouvelles_7j"),
    )
    return totals.select(as_of.alias("as_of"), "*", best_r2.alias("best_r2"))


def _cast_measures_to_double(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {name: F.col(name).cast("double") for name in ("prix", "surface_m2")}
    )


def _with_median_price(
    listings: DataFrame, by: list[str], **aggregates: Column
) -> DataFrame:
    report = aggregate_with_medians(
        _cast_measures_to_double(listings), by, _PRICE_MEDIAN_SPEC, **aggregates
    )
    return report.withColumn("prix_median", round_half_up(F.col("prix_median")))


def _price_aggregates() -> dict[str, Column]:
    return {
        "prix_moyen": _mean_price(),
        "prix_min": F.round(F.min("prix")),
        "prix_max": F.round(F.max("prix")),
    }


def _mean_price() -> Column:
    return round_half_up(F.avg("prix"))


def _mean_surface() -> Column:
    return round_half_up(F.avg("surface_m2"), 1)


def _mean_unit_price() -> Column:
    return round_half_up(F.avg(F.try_divide("prix", "surface_m2")))


def _unit_price_as_decimal() -> Column:
    return F.round(unit_price(), 2).cast("decimal(20,2)")
