"""Predictive models trained on candidate registration data."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.layouts import ABSENT, EXPELLED, PRESENT, PROFILE, question_fields
from lakemart.models.yearly import score_latest_year
from lakemart.records import candidates, filter_eligible
from lakemart.session import cached
from lakemart.sources.labels import CodeLists

# The socioeconomic questions common to all exam years.
SOCIOECONOMIC_QUESTIONS = question_fields(25)
HOUSEHOLD_SIZE = "q005"
# L2 penalties, relative to the summed loss rather than the mean: coefficients of answers given by
# only a few dozen candidates shrink towards zero, and the shrinkage weakens as the data grows.
_SCORE_PENALTY = 100.0
_ABSENCE_PENALTY = 30.0
_HASHED_FEATURES = 2**14
# A row of a few bytes on disk expands to a vector of over 400, read on every training iteration.
_VECTORS_PER_TASK = 200_000


def predict_maths_scores(exam: DataFrame, labels: CodeLists) -> DataFrame:
    """Predict the latest year's maths scores by ridge regression on one-hot socioeconomic answers.

    Null and unknown codes share one category; a category unseen in training has no effect.
    """
    categorical_cols = [
        name for name in SOCIOECONOMIC_QUESTIONS if name != HOUSEHOLD_SIZE
    ]
    encoded_cols = [f"{name}_vector" for name in categorical_cols]
    labelled_df = (
        filter_eligible(exam)
        .dropna(subset="nu_nota_mt")
        .fillna(0, HOUSEHOLD_SIZE)
        .select(
            "nu_inscricao",
            "ano_prova",
            F.col("nu_nota_mt").alias("label"),
            HOUSEHOLD_SIZE,
            *(_category_index(name, labels) for name in categorical_cols),
        )
    )

    def fit(train_df: DataFrame) -> PipelineModel:
        count, stddev = train_df.agg(F.count("*"), F.stddev_pop("label")).first()
        stages = [
            OneHotEncoder(
                inputCols=categorical_cols, outputCols=encoded_cols, dropLast=False
            ),
            VectorAssembler(
                inputCols=[HOUSEHOLD_SIZE, *encoded_cols], outputCol="features"
            ),
            # Spark divides the penalty by the label's stddev. The normal solver takes one pass.
            LinearRegression(
                regParam=_SCORE_PENALTY * stddev / count,
                standardization=False,
                solver="normal",
            ),
        ]
        return Pipeline(stages=stages).fit(train_df)

    return score_latest_year(labelled_df, fit)


def predict_absence_risk(exam: DataFrame) -> DataFrame:
    """Predict each latest-year candidate's `risk` of missing the maths exam by logistic regression.

    Raw codes are hashed into a fixed number of features, so null, invalid and unseen codes need no
    vocabulary and cannot increase the model size.
    """
    hash_exprs = ", ".join(
        f"hash('{name}', {name})" for name in (*PROFILE, *SOCIOECONOMIC_QUESTIONS)
    )
    labelled_df = (
        candidates(exam)
        .filter(F.col("tp_presenca_mt").isin(ABSENT, PRESENT, EXPELLED))
        .selectExpr(
            "nu_inscricao",
            "ano_prova",
            f"int(tp_presenca_mt = '{ABSENT}') AS label",
            f"array({hash_exprs}) AS codes",
        )
    )

    def fit(train_df: DataFrame) -> PipelineModel:
        hasher = HashingTF(
            inputCol="codes", outputCol="features", numFeatures=_HASHED_FEATURES
        )
        count = train_df.count()
        cores = train_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(cores, math.ceil(count / _VECTORS_PER_TASK))
        repartitioned_df = train_df.select("label", "codes").repartition(num_partitions)
        with cached(
            hasher.transform(repartitioned_df).select("label", "features")
        ) as features_df:
            regression = LogisticRegression(
                family="binomial",
                regParam=_ABSENCE_PENALTY / count,
                standardization=False,
                tol=1e-4,
            )
            return PipelineModel([hasher, regression.fit(features_df)])

    absence_prob = vector_to_array(F.col("probability"))[1]
    return score_latest_year(labelled_df, fit, absence_prob).withColumnRenamed(
        "prediction", "risk"
    )


def _category_index(field: str, labels: CodeLists) -> Column:
    """Return the field's category index, with cardinality metadata to avoid an encoder scan."""
    num_codes = len(labels[field])
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_codes + 1}}
    return F.coalesce(labels.numbered(field), F.lit(num_codes)).alias(
        field, metadata=metadata
    )
