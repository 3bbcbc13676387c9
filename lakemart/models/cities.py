"""City-level models: income-adjusted scores and clustering by school resources."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.literals import literal, literal_array
from lakemart.records import filter_eligible, schools, yes_count
from lakemart.session import materialize
from lakemart.sources.labels import CodeLists

# School resources used as clustering features, mapped to their census flag columns.
RESOURCES = {
    "internet": "in_internet",
    "library": "in_biblioteca",
    "science_lab": "in_laboratorio_ciencias",
    "sports_court": "in_quadra_esportes",
    "mains_water": "in_agua_rede_publica",
}
_CLUSTER_ATTEMPTS = 10


def adjusted_scores(
    exam: DataFrame, labels: CodeLists, penalty: float = 10.0
) -> DataFrame:
    """Compute the raw and income-adjusted mean maths score for each city and year.

    Scores are modelled as the yearly mean plus a city effect and a family income effect, fitted by
    ridge regression with L2 weight `penalty`. Given the income effects, each city effect has a
    closed form. Substituting it leaves one equation per income band, so the exact solution takes
    two aggregations and no iteration, regardless of the number of cities.
    """
    bands = range(len(labels["q006"]) + 1)
    scores_df = filter_eligible(exam).dropna(subset="nu_nota_mt")
    # Band 0 holds null and unknown codes.
    banded_df = scores_df.withColumn(
        "band", F.coalesce(labels.numbered("q006") + 1, F.lit(0))
    )
    band_aggs = {
        "counts": "count_if(band = {})",
        "sums": "sum(if(band = {}, nu_nota_mt, 0))",
    }
    city_stats = materialize(
        banded_df.groupBy("ano_prova", "city", "state").agg(
            F.count("*").alias("candidates"),
            F.sum("nu_nota_mt").alias("total"),
            *(
                F.expr(f"array({', '.join(map(template.format, bands))}) AS {name}")
                for name, template in band_aggs.items()
            ),
        )
    )
    year_cases = " ".join(
        f"WHEN {literal(year)} THEN {literal_array(solution)}"
        for year, solution in _fit_income_effects(city_stats, bands, penalty).items()
    )
    coefs = F.expr(
        f"CASE ano_prova {year_cases} END"
        if year_cases
        else "CAST(NULL AS array<double>)"
    )
    income_effect = " + ".join(f"counts[{band}] * fit[{band + 1}]" for band in bands)
    city_effect = f"(total - candidates * fit[0] - ({income_effect})) / (candidates + {float(penalty)}D)"
    return city_stats.withColumn("fit", coefs).selectExpr(
        "ano_prova",
        "city",
        "state",
        "candidates",
        "total / candidates AS raw_mean",
        f"fit[0] + {city_effect} AS adjusted_mean",
    )


def _fit_income_effects(
    city_stats: DataFrame, bands: range, penalty: float
) -> dict[str, list[float]]:
    """Return each year's coefficients: the mean score, then the effect of each income band."""
    shares = city_stats.selectExpr(
        "*", "posexplode(counts) AS (band, count)"
    ).withColumn("share", F.col("count") / (F.col("candidates") + penalty))
    terms = [
        "count",
        "sums[band]",
        "share * total",
        *(f"share * counts[{band}]" for band in bands),
    ]
    sums = shares.groupBy("ano_prova", "band").agg(
        *(F.expr(f"sum({term})") for term in terms)
    )
    equations: dict[str, np.ndarray] = {}
    for year, band, *values in sums.collect():
        equations.setdefault(year, np.zeros((len(bands), len(terms))))[band] = values

    solutions = {}
    for year, matrix in equations.items():
        (count, total, city_total), cross_terms = matrix[:, :3].T, matrix[:, 3:]
        mean = total.sum() / count.sum()
        residual = total - mean * count - (city_total - mean * cross_terms.sum(axis=1))
        effects = np.linalg.solve(np.diag(count + penalty) - cross_terms, residual)
        solutions[year] = [float(mean), *effects.tolist()]
    return solutions


def resource_clusters(
    census: DataFrame, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Compute each city-year's share of schools per resource and assign a k-means `cluster`."""
    shares = (
        schools(census)
        .dropna(subset=["city", "state"])
        .groupBy("ano_censo", "city", "state")
        .agg(
            *(F.avg(yes_count([flag])).alias(name) for name, flag in RESOURCES.items())
        )
    )
    sorted_df = materialize(shares.sortWithinPartitions("ano_censo", "city", "state"))
    features_df = VectorAssembler(
        inputCols=list(RESOURCES), outputCol="features"
    ).transform(sorted_df)
    k = sorted_df.select(*RESOURCES).distinct().limit(num_clusters).count()
    if k < 2:
        return sorted_df.withColumn("cluster", F.lit(0))

    # Retry with a new seed if a cluster ends up empty, which is likeliest with few distinct points.
    for attempt in range(_CLUSTER_ATTEMPTS):
        kmeans = KMeans(k=k, seed=seed + attempt, initSteps=2 + attempt, maxIter=200)
        model = kmeans.setPredictionCol("cluster").fit(features_df)
        if np.count_nonzero(model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"No start filled all {k} clusters in {_CLUSTER_ATTEMPTS} attempts"
    )
