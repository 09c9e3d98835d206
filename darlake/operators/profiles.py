"""Profiles of clean and raw listings by portal, type, city, amenity and batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darlake.functions.numbers import percent, round_half_even
from darlake.functions.predicates import all_not_null
from darlake.operators.aggregates import aggregate_with_medians, aggregate_with_total
from darlake.operators.cleaning import normalize_nulls
from darlake.operators.ordering import keep_first, with_report_rank
from darlake.schema import AMENITY_FLAGS, PORTALS

TOP_CITIES_PER_BATCH = 5


def headline_figures(clean: DataFrame) -> DataFrame:
    """Return one row of unrounded market metrics: counts, price and area statistics, and completeness."""
    distinct_columns = {
        "nb_villes": "ville",
        "nb_sources": "source",
        "nb_types": "type_bien",
        "nb_dates": "date_scraping",
    }
    summary = aggregate_with_medians(
        clean,
        [],
        {
            "prix_median": "prix",
            "surface_median": "surface_m2",
            "prix_m2_median": "prix_m2",
        },
        total_annonces=F.count("*"),
        **{name: F.count_distinct(column) for name, column in distinct_columns.items()},
        prix_moyen=F.avg("prix"),
        prix_min=F.min("prix"),
        prix_max=F.max("prix"),
        surface_moy=F.avg("surface_m2"),
        prix_m2_moy=F.avg("prix_m2"),
        pct_prix=percent(F.count("prix"), F.count("*")),
        pct_surface=percent(F.count("surface_m2"), F.count("*")),
    )
    price_columns = ("prix_moyen", "prix_median", "prix_min", "prix_max")
    surface_columns = ("surface_moy", "surface_median", "prix_m2_moy", "prix_m2_median")
    return summary.select(
        "total_annonces",
        *distinct_columns,
        *price_columns,
        *surface_columns,
        "pct_prix",
        "pct_surface",
    )


def compute_value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value's count, percentage and rank for low-cardinality columns, one ``axis`` per column."""
    counts = (
        df.unpivot([], list(columns), "axis", "label").groupBy("axis", "label").count()
    )
    share = percent(F.col("count"), F.sum("count").over(Window.partitionBy("axis")))
    shares = counts.select(
        "axis", "label", F.col("count").alias("nb_annonces"), share.alias("pct")
    )
    return with_report_rank(shares, [F.desc("nb_annonces"), "label"], within=["axis"])


def get_top_values(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the most frequent non-null values of a column, breaking ties by value."""
    order_by = [F.desc("nb_annonces"), column]
    counts = (
        df.filter(all_not_null(column))
        .groupBy(column)
        .agg(F.count("*").alias("nb_annonces"))
    )
    return with_report_rank(counts.orderBy(*order_by).limit(limit), order_by).select(
        "rank_no", column, "nb_annonces"
    )


def segment_profiles(clean: DataFrame) -> DataFrame:
    """Return price and area statistics per portal, type and city. City rows cover priced listings only."""
    segments = clean.withColumn(
        "ville", F.when(F.col("prix").isNotNull(), F.col("ville"))
    ).unpivot(
        ["id_annonce", "prix", "surface_m2", "prix_m2"],
        ["source", "type_bien", "ville"],
        "axis",
        "label",
    )
    profiles = aggregate_with_medians(
        segments.filter(all_not_null("label")),
        ["axis", "label"],
        {"prix_median": "prix"},
        nb_annonces=F.count("id_annonce"),
        prix_moyen=F.avg("prix"),
        surface_moy=F.avg("surface_m2"),
        prix_m2_moy=F.avg("prix_m2"),
    )
    metric_columns = ("prix_moyen", "prix_median", "surface_moy", "prix_m2_moy")
    rounded = (round_half_even(F.col(name)).alias(name) for name in metric_columns)
    return profiles.select("axis", "label", "nb_annonces", *rounded)


def amenity_profile(clean: DataFrame) -> DataFrame:
    """Return each amenity's prevalence among non-null flags, along with the overall mean amenity score."""
    amenity_stats = (
        F.struct(
            F.lit(flag).alias("amenity"),
            F.count(flag).alias("nb_known"),
            (F.avg(flag) * 100).alias("pct"),
        )
        for flag in AMENITY_FLAGS
    )
    totals = clean.agg(
        F.array(*amenity_stats).alias("amenities"),
        F.avg("score_equipements").alias("score_moyen"),
    )
    return totals.select(F.inline("amenities"), "score_moyen")


def mean_price_by_amenity_score(clean: DataFrame) -> DataFrame:
    """Return the count and mean price of priced listings per amenity score."""
    by_score = clean.filter(all_not_null("prix", "score_equipements")).groupBy(
        "score_equipements"
    )
    return by_score.agg(
        F.count("*").alias("nb_annonces"),
        round_half_even(F.avg("prix")).alias("prix_moyen"),
    )


def compute_batch_stats(clean: DataFrame) -> DataFrame:
    """Compute statistics per batch of clean listings. ``is_day_report`` flags the last batch of each day."""

    def collect_ranked_counts(column: str) -> Column:
        entry = F.struct(
            -F.col("nb"), F.struct(F.col(column).alias("name"), "nb").alias("entry")
        )
        return F.sort_array(F.collect_list(F.when(F.col("axis") == column, entry)))[
            "entry"
        ]

    batched = clean.filter(all_not_null("batch_at"))
    portal_counts = {
        f"nb_{portal}": F.count_if(F.col("source") == portal) for portal in PORTALS
    }
    aggregates = {
        "total_annonces": F.count("*"),
        **portal_counts,
        "prix_moyen": F.avg("prix"),
    }
    totals = aggregate_with_medians(
        batched, ["batch_at"], {"prix_median": "prix"}, **aggregates
    )
    grouped = batched.groupingSets(
        [["batch_at", "type_bien"], ["batch_at", "ville"]],
        "batch_at",
        "type_bien",
        "ville",
    )
    axis = F.when(F.grouping("ville") == 0, "ville").otherwise("type_bien")
    counts = grouped.agg(axis.alias("axis"), F.count("*").alias("nb"))
    # The top-N limit only affects cities: each type has its own window partition, so all types are kept.
    top_counts = keep_first(
        counts,
        ["batch_at", "axis", "type_bien"],
        [F.desc("nb"), "ville"],
        TOP_CITIES_PER_BATCH,
    )
    rankings = top_counts.groupBy("batch_at").agg(
        collect_ranked_counts("type_bien").alias("types_biens"),
        collect_ranked_counts("ville").alias("villes_top5"),
    )
    last_batch_of_day = F.max("batch_at").over(
        Window.partitionBy(F.col("batch_at").cast("date"))
    )
    # Every batch has rankings, but Spark can eliminate a left join when no ranking column is selected.
    return (
        totals.join(rankings, "batch_at", "left")
        .select(
            "batch_at",
            "total_annonces",
            *portal_counts,
            "types_biens",
            "villes_top5",
            "prix_moyen",
            "prix_median",
        )
        .withColumn("is_day_report", F.col("batch_at") == last_batch_of_day)
    )


def compute_extraction_yield(raw: DataFrame) -> DataFrame:
    """Return price coverage and statistics of raw listings per portal: overall, by type and by city."""
    segments = (
        normalize_nulls(raw)
        .withColumn("total", F.lit("total"))
        .unpivot(["source", "prix"], ["total", "type_bien", "ville"], "axis", "label")
        .filter(all_not_null("label"))
    )
    keys = ["source", "axis", "label"]
    report = aggregate_with_medians(
        segments,
        keys,
        {"prix_median": "prix"},
        nb_annonces=F.count("*"),
        avec_prix=F.count("prix"),
        sans_prix=F.count_if(F.col("prix").isNull()),
        prix_moyen=F.avg("prix"),
        prix_min=F.min("prix"),
        prix_max=F.max("prix"),
    )
    return report.select(
        *keys,
        "nb_annonces",
        "avec_prix",
        "sans_prix",
        "prix_moyen",
        "prix_median",
        "prix_min",
        "prix_max",
    )


def approx_raw_profile(
    raw: DataFrame, hll_precision: int = 14, accuracy: int = 1000
) -> DataFrame:
    """Estimate distinct URLs, distinct cities and the median price with sketches, per portal and overall.

    The defaults give about 0.8% error in the counts and 0.1% in the median's rank.
    """
    return aggregate_with_total(
        normalize_nulls(raw.select("source", "url", "ville", "prix")),
        "source",
        nb_urls=F.hll_sketch_estimate(F.hll_sketch_agg("url", hll_precision)),
        nb_villes=F.hll_sketch_estimate(F.hll_sketch_agg("ville", hll_precision)),
        prix_median=F.percentile_approx("prix", 0.5, accuracy),
    )
