"""Reports that compare cities and relate their scores to their school resources.

A city is identified by the normalized city name and state of the candidate's school. Where possible,
exam and census records are aggregated to one row per city and year before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.layouts import CensusLayout
from lakemart.operators.joins import lookup_join
from lakemart.operators.structure import melt
from lakemart.records import filter_eligible, schools, yes_count
from lakemart.reports.overall import RAW_SCORES, aggregate_by_quantile, mean_of
from lakemart.session import materialize

CITY_YEAR_KEYS = ["ano_prova", "city", "state"]


def scorecard(exam: DataFrame, census: DataFrame, layout: CensusLayout) -> DataFrame:
    """Return the overall score and mean resources per school for city-years that have both."""
    resources_df = (
        schools(census, "ano_prova")
        .groupBy(CITY_YEAR_KEYS)
        .agg(
            F.count("*").alias("school_rows"),
            F.avg(yes_count(layout.flag_counters["qt_internet"])).alias(
                "internet_per_school"
            ),
            F.avg(yes_count(layout.facility_flags)).alias("facilities_per_school"),
        )
    )
    scores_df = aggregate_by_quantile(filter_eligible(exam), CITY_YEAR_KEYS)
    return scores_df.join(resources_df, CITY_YEAR_KEYS).withColumnRenamed(
        "ano_prova", "year"
    )


def scores_by_facilities(
    exam: DataFrame, census: DataFrame, layout: CensusLayout, band_width: int = 5
) -> DataFrame:
    """Compute the overall score by year and mean facilities per school in the candidate's city.

    `band` is that mean rounded down to a multiple of `band_width`; null if the city has no schools.
    """
    totals_df = (
        schools(census, "ano_prova")
        .groupBy(CITY_YEAR_KEYS)
        .agg(
            F.sum(yes_count(layout.facility_flags)).alias("total"),
            F.count("*").alias("rows"),
        )
    )
    band_expr = f"int(total DIV (rows * {int(band_width)}) * {int(band_width)}) AS band"
    bands_df = materialize(totals_df.selectExpr(*CITY_YEAR_KEYS, band_expr))
    eligible_df = filter_eligible(exam)
    keys = ["ano_prova", "band"]
    scores_df = aggregate_by_quantile(
        lookup_join(eligible_df, bands_df, CITY_YEAR_KEYS, "left"), keys
    )
    city_counts_df = (
        eligible_df.select(CITY_YEAR_KEYS)
        .distinct()
        .join(bands_df, CITY_YEAR_KEYS, "left")
        .groupBy(keys)
        .count()
    )
    return (
        scores_df.unionByName(city_counts_df, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            F.max("count").alias("cities"),
            *(F.max(c).alias(c) for c in ("candidates", "nota")),
        )
    )


def resource_correlation(
    exam: DataFrame, census: DataFrame, layout: CensusLayout
) -> DataFrame:
    """Correlate cities' mean maths scores with their share of schools with each facility, by year."""
    mean_scores_df = (
        filter_eligible(exam)
        .dropna(subset="nu_nota_mt")
        .groupBy(CITY_YEAR_KEYS)
        .agg(F.avg("nu_nota_mt").alias("score"))
    )
    shares_df = (
        schools(census, "ano_prova")
        .groupBy(CITY_YEAR_KEYS)
        .agg(*(F.avg(yes_count([flag])).alias(flag) for flag in layout.facility_flags))
    )
    cities_df = mean_scores_df.join(shares_df, CITY_YEAR_KEYS)
    unpivoted_df = melt(
        cities_df, ["ano_prova", "score"], layout.facility_flags, "flag", "share"
    )
    has_variance = "min(share) < max(share) AND min(score) < max(score)"
    pearson_expr = (
        "try_divide(covar_pop(share, score), stddev_pop(share) * stddev_pop(score))"
    )
    return unpivoted_df.groupBy(F.col("ano_prova").alias("year"), "flag").agg(
        F.count("*").alias("cities"),
        F.expr(f"if({has_variance}, round({pearson_expr}, 9), NULL) AS correlation"),
    )


def top_by_state(
    exam: DataFrame, max_rank: int = 3, min_candidates: int = 5
) -> DataFrame:
    """Return the top cities per state and year by mean overall score; ties share a rank."""
    cities_df = (
        filter_eligible(exam)
        .dropna(subset=RAW_SCORES)
        .groupBy("ano_prova", "state", "city")
        .agg(F.count("*").alias("candidates"), F.avg(mean_of(RAW_SCORES)).alias("nota"))
        .filter(F.col("candidates") >= min_candidates)
    )
    rank_window = Window.partitionBy("ano_prova", "state").orderBy(
        F.round("nota", 6).desc()
    )
    return (
        cities_df.withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") <= max_rank)
        .select("ano_prova", "state", "city", "place", "candidates", "nota")
    )


def score_trend(exam: DataFrame) -> DataFrame:
    """Compare each city's yearly overall score with that of the previous calendar year."""
    scores_df = aggregate_by_quantile(
        filter_eligible(exam), ["state", "city", "ano_prova"]
    )
    city_window = Window.partitionBy("state", "city").orderBy(
        F.col("ano_prova").cast("int")
    )
    return scores_df.withColumn(
        "previous_nota", F.max("nota").over(city_window.rangeBetween(-1, -1))
    ).withColumn("ratio", F.try_divide("nota", "previous_nota"))
