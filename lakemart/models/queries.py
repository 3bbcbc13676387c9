"""Query entry points that run each model on a folder of source tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lakemart.models import cities, registration
from lakemart.plans import silver
from lakemart.session import create_scratch_folder
from lakemart.sources.tables import DeliveredTables


def questionnaire_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the latest year's maths scores from socioeconomic answers alone."""
    source = DeliveredTables.open(spark, folder)
    return registration.predict_maths_scores(source.exam(), source.labels)


def absence_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each latest-year candidate's risk of missing the maths exam."""
    return registration.predict_absence_risk(DeliveredTables.open(spark, folder).exam())


def city_adjusted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each city's mean maths score per year, adjusted for family income."""
    source = DeliveredTables.open(spark, folder)
    return cities.adjusted_scores(source.exam(), source.labels)


def city_resource_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group city-years into up to five clusters by their school resources."""
    return cities.resource_clusters(DeliveredTables.open(spark, folder).census())
