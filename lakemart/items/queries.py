"""Entry points that run each item analysis on a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.items import ability, bias, calibration, difficulty, linking, statistics
from lakemart.sources.tables import DeliveredTables


def answer_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report answer key mismatches between candidate records and the item table, per booklet."""
    source = DeliveredTables.open(spark, folder)
    return statistics.check_answer_keys(source.exam(), source.items())


def item_answer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the candidates who chose each option and who answered correctly, per item."""
    source = DeliveredTables.open(spark, folder)
    return statistics.count_answers(source.exam(), source.items())


def item_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each booklet position discriminates between high and low scorers."""
    return statistics.discrimination(DeliveredTables.open(spark, folder).exam())


def score_by_correct_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score range by year, area and number of correct answers."""
    return statistics.compute_score_ranges(DeliveredTables.open(spark, folder).exam())


def ability_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each answer sheet's ability on the exam scale from published item parameters."""
    source = DeliveredTables.open(spark, folder)
    return ability.estimate_abilities(source.exam(), source.items())


def item_difficulty_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each item's Rasch difficulty from responses alone."""
    source = DeliveredTables.open(spark, folder)
    return difficulty.fit_difficulties(source.exam(), source.items())


def item_group_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Screen each item for differential item functioning by sex, matching candidates on raw score."""
    source = DeliveredTables.open(spark, folder)
    return bias.compute_gender_dif(source.exam(), source.items())


def item_parameter_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Re-estimate each item's discrimination, difficulty and guessing on a common scale."""
    source = DeliveredTables.open(spark, folder)
    return calibration.calibrate(source.exam(), source.items())


def item_year_linking(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly ability distributions on a common scale from exam and panel responses alone."""
    source = DeliveredTables.open(spark, folder)
    calibrated_df = calibration.calibrate(source.exam(), source.items(), anchored=False)
    return linking.link_years(calibrated_df, source.linking_answers())
