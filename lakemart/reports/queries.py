"""Query entry points that run the reports on a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans import gold, silver
from lakemart.reports import candidates, cities, schools, star
from lakemart.sources.lake import Lake, Table
from lakemart.sources.tables import DeliveredTables


def report_phones_median(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median-based overall score by year and number of mobile phones at home."""
    return _answer_report(DeliveredTables.open(spark, folder), star.PHONES)


def report_computers_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean overall score by year and number of computers at home."""
    return _answer_report(DeliveredTables.open(spark, folder), star.COMPUTERS)


def report_internet_median(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median-based overall score by year and internet access at home."""
    return _answer_report(DeliveredTables.open(spark, folder), star.INTERNET)


def report_income_median(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median-based overall score by year and family income band."""
    return _answer_report(DeliveredTables.open(spark, folder), star.INCOME)


def report_template(spark: SparkSession, folder: str) -> DataFrame:
    """Run the generic score report by year, school type and mother's education level."""
    _publish_star(DeliveredTables.open(spark, folder), *gold.EXAM_TABLES)
    return star.score_report(
        spark, question="q002", dimension="tp_escola", metric="median"
    )


def report_all_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall score by year, question and answer for all household questions."""
    source = DeliveredTables.open(spark, folder)
    return candidates.scores_by_question(source.exam(), source.labels)


def report_profile_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall score per year by sex, ethnic group and school type, with all subtotals."""
    source = DeliveredTables.open(spark, folder)
    return candidates.profile_subtotals(source.exam(), source.labels)


def report_income_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the overall score by year and income answer, using approximate medians for speed."""
    source = DeliveredTables.open(spark, folder)
    return candidates.approx_scores_by_income(source.exam(), source.labels)


def score_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count candidates by year, subject and score band."""
    return candidates.band_counts(DeliveredTables.open(spark, folder).exam())


def state_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and exact quantiles of each subject's score by state and year."""
    return candidates.state_distribution(DeliveredTables.open(spark, folder).exam())


def candidate_national_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank fully scored candidates per year, nationally and by exam site state."""
    return candidates.national_ranks(DeliveredTables.open(spark, folder).exam())


def attendance_by_income(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize attendance by year, state and income, including absentees the fact table omits."""
    source = DeliveredTables.open(spark, folder)
    return candidates.attendance(source.exam(), source.labels)


def city_year_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall score and school resources for each city and year."""
    source = DeliveredTables.open(spark, folder)
    return cities.scorecard(source.exam(), source.census(), source.census_layout)


def report_by_city_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall score by year and the city's mean number of facilities per school."""
    source = DeliveredTables.open(spark, folder)
    return cities.scores_by_facilities(
        source.exam(), source.census(), source.census_layout
    )


def score_resource_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation between cities' maths scores and each school facility, by year."""
    source = DeliveredTables.open(spark, folder)
    return cities.resource_correlation(
        source.exam(), source.census(), source.census_layout
    )


def top_cities_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three cities per state and year."""
    return cities.top_by_state(DeliveredTables.open(spark, folder).exam())


def city_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year-over-year trend in each city's overall score."""
    return cities.score_trend(DeliveredTables.open(spark, folder).exam())


def census_flag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of open schools that answer yes to each flag, by state and year."""
    source = DeliveredTables.open(spark, folder)
    return schools.flag_coverage(source.census(), source.census_layout)


def census_enrolment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum all pupil, teacher and class counts by year, state and school ownership."""
    source = DeliveredTables.open(spark, folder)
    return schools.enrolment_totals(
        source.census(), source.labels, source.census_layout
    )


def _publish_star(source: DeliveredTables, *tables: Table) -> None:
    lake = Lake.scratch(source.spark)
    gold.write_star(
        lake, silver.build_table_rows(silver.EXAM, source), source.labels, tables
    )
    gold.register_views(lake)


def _answer_report(source: DeliveredTables, report: star.AnswerReport) -> DataFrame:
    _publish_star(source, gold.FACT, gold.HOUSEHOLDS)
    return star.answer_report(source.spark, report, source.labels)
