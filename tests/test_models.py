from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from lakemart.layouts import PROFILE
from lakemart.models import queries, registration
from lakemart.plans import silver
from tests.odd_rows import score_fields
from tests.support import (
    query_duckdb,
    assert_same_rows,
    track_bytes_read,
    make_candidate,
    data_folder,
    sample,
    make_school,
    write_tables,
)


def rmse(labels, predictions) -> float:
    return float(np.sqrt(np.mean((labels - predictions) ** 2)))


def query_pandas(folder: str, sql: str) -> pd.DataFrame:
    return pd.DataFrame(query_duckdb(folder, sql))


def assert_scores_latest_year(
    predictions: pd.DataFrame, dataset: pd.DataFrame
) -> pd.DataFrame:
    """Assert that each row of the latest year was scored once, and return prior years' rows."""
    is_latest_year = dataset["ano_prova"] == dataset["ano_prova"].max()
    columns = ["nu_inscricao", "ano_prova", "label"]
    assert sorted(predictions[columns].values.tolist()) == sorted(
        dataset[is_latest_year][columns].values.tolist()
    )
    return dataset[~is_latest_year]


@pytest.mark.parametrize(
    ("scale", "least_rows", "error_share"),
    [("sf0.01", 300, 1.0), ("sf0.1", 3000, 0.96)],
)
def test_questionnaire_model_beats_baseline_on_holdout_year(
    spark, scale, least_rows, error_share
):
    folder = data_folder(scale)
    dataset = query_pandas(
        folder,
        """-- uses: eligible
        SELECT nu_inscricao, ano_prova, nu_nota_mt AS label FROM eligible WHERE label NOTNULL""",
    )
    predictions = queries.questionnaire_score_model(spark, folder).toPandas()
    assert len(predictions) >= least_rows
    training_set = assert_scores_latest_year(predictions, dataset)
    baseline_rmse = rmse(predictions["label"], training_set["label"].mean())
    assert (
        rmse(predictions["label"], predictions["prediction"])
        < error_share * baseline_rmse
    )


@pytest.mark.parametrize(
    ("scale", "least_rows", "least_chance"),
    [("sf0.01", 500, 0.55), ("sf0.1", 5000, 0.6)],
)
def test_absence_model_meets_minimum_auc_on_holdout_year(
    spark, scale, least_rows, least_chance
):
    folder = data_folder(scale)
    dataset = query_pandas(
        folder,
        """-- uses: exam
        SELECT nu_inscricao, ano_prova, (tp_presenca_mt = '0')::INTEGER AS label
        FROM exam WHERE tp_presenca_mt IN ('0', '1', '2')""",
    )
    predictions = queries.absence_risk_model(spark, folder).toPandas()
    assert len(predictions) >= least_rows
    assert_scores_latest_year(predictions, dataset)
    assert predictions["risk"].between(0, 1).all()
    positive_risks, negative_risks = (
        predictions["risk"][predictions["label"] == label].to_numpy()
        for label in (1, 0)
    )
    assert (
        np.mean(np.sign(positive_risks[:, None] - negative_risks) + 1) / 2
        >= least_chance
    )


@pytest.mark.parametrize(
    "query", [queries.questionnaire_score_model, queries.absence_risk_model]
)
def test_registration_models_handle_unseen_categories_and_single_year(
    spark, tmp_path, query
):
    train_rows = [make_candidate(1, 2018, q001="A", **score_fields(400.0))]
    holdout_rows = [
        make_candidate(
            2, 2019, q001="B", q002="?", q005=9, tp_sexo="?", **score_fields(500.0)
        )
    ] * 2
    assert query(
        spark, write_tables(tmp_path / "single", exam_candidates=holdout_rows)
    ).isEmpty()
    first_row, second_row = query(
        spark,
        write_tables(tmp_path / "both", exam_candidates=train_rows + holdout_rows),
    ).collect()
    assert first_row == second_row
    assert np.isfinite(first_row[-1])


def test_absence_model_fit_limits_vectors_read_per_task(spark, monkeypatch):
    num_rows = 8_000
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(registration, "_VECTORS_PER_TASK", num_rows // num_tasks)
    # Synthetic records with identical answers, all in one partition.
    fields = (
        f"'A' AS {name}" for name in (*PROFILE, *registration.SOCIOECONOMIC_QUESTIONS)
    )
    exam_df = spark.range(0, num_rows + 1, 1, 1).selectExpr(
        "string(id) AS nu_inscricao",
        f"IF(id < {num_rows}, '2018', '2019') AS nu_ano",
        "IF(id % 4 = 0, '0', '1') AS tp_presenca_mt",
        *fields,
    )
    with track_bytes_read(spark) as bytes_read:
        (scored_row,) = registration.predict_absence_risk(exam_df).collect()
    assert max(bytes_read) < 600 * num_rows / num_tasks
    assert scored_row.risk == pytest.approx(0.25, abs=0.01)


def test_adjusted_scores_match_row_level_ridge_regression(spark, odd_folder):
    dataset = query_pandas(
        odd_folder,
        """-- uses: eligible
        SELECT ano_prova, city || '|' || state AS place, coalesce(raw_code, '') AS band, nu_nota_mt
        FROM eligible LEFT JOIN code_labels ON field_name = 'q006' AND raw_code = q006
        WHERE nu_nota_mt IS NOT NULL""",
    )
    expected = {}
    for year, year_rows in dataset.groupby("ano_prova"):
        city_dummies = pd.get_dummies(year_rows["place"], dtype=float)
        scores = year_rows["nu_nota_mt"]
        design_matrix = np.hstack(
            [city_dummies, pd.get_dummies(year_rows["band"], dtype=float)]
        )
        normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(
            design_matrix.shape[1]
        )
        effects = np.linalg.solve(
            normal_matrix, design_matrix.T @ (scores - scores.mean())
        )
        for city_key, effect in zip(city_dummies.columns, effects):
            city_scores = scores[year_rows["place"] == city_key]
            values = (len(city_scores), city_scores.mean(), scores.mean() + effect)
            expected[(year, *city_key.split("|"))] = pytest.approx(values, rel=1e-9)

    actual = queries.city_adjusted_scores(spark, odd_folder).collect()
    assert {row[:3]: row[3:] for row in actual} == expected


def test_resource_clusters_converge_with_low_within_cluster_variance(spark, odd_folder):
    result_df = queries.city_resource_clusters(spark, odd_folder)
    features_sql = """-- uses: census
        SELECT year AS ano_censo, city, state,
            avg(if(in_internet = '1', 1, 0)) AS internet,
            avg(if(in_biblioteca = '1', 1, 0)) AS library,
            avg(if(in_laboratorio_ciencias = '1', 1, 0)) AS science_lab,
            avg(if(in_quadra_esportes = '1', 1, 0)) AS sports_court,
            avg(if(in_agua_rede_publica = '1', 1, 0)) AS mains_water
        FROM census WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY ALL"""
    assert_same_rows(result_df.drop("cluster"), query_duckdb(odd_folder, features_sql))

    result_pdf = result_df.toPandas()
    points = result_pdf.iloc[:, 3:8].to_numpy()
    clusters = result_pdf["cluster"].to_numpy()
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.98
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.65 * len(
        points
    ) * points.var(axis=0).sum()


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    census = [
        make_school(n, no_municipio=f"City {n}", in_internet=str(n % 2))
        for n in range(6)
    ]
    result_df = queries.city_resource_clusters(
        spark, write_tables(tmp_path, school_census=census)
    )
    assert sorted(
        row.cluster for row in result_df.drop("city").distinct().collect()
    ) == [0, 1]
