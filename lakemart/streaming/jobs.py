"""Streaming jobs. Each starts a query that maintains one lake table.

If `every` is set to a trigger interval, such as '5 minutes', the job keeps running. Otherwise it
processes the data that has arrived since its last run and then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions.files import base_name, infer_dataset
from lakemart.layouts import QUESTIONS, CensusLayout
from lakemart.operators.ranking import first_per_group
from lakemart.plans import gold, silver
from lakemart.records import filter_eligible, schools, yes_count
from lakemart.reports.overall import aggregate_by_mean
from lakemart.reports.star import AnswerReport
from lakemart.session import cached, materialize
from lakemart.sources.keyed import UpsertTable, AggregateTable
from lakemart.sources.labels import CodeLists
from lakemart.sources.lake import Lake, Table
from lakemart.streaming.running import for_each_batch, write_stream_totals

LANDING_VOLUMES = Table("transient", "landing-volumes")
EXAM_VERSIONS = Table("silver", "enem-versions", ("ano_prova",))
CURRENT_SCHOOLS = Table("silver", "censo-escolar-current", ("ano_censo",))
CITY_TOTALS = Table("gold", "censo-escolar-city-totals", ("ano_censo",))
ANSWER_SETS = Table("gold", "enem-answer-sets")
CENSUS_MATCHES = Table("gold", "enem-census-matches")

_CITY_YEAR_KEYS = ("ano_censo", "city", "state")


def report_table(report: AnswerReport) -> Table:
    return Table("gold", f"enem-report-{report.name}")


def answer_sets(lake: Lake) -> AggregateTable:
    """Return the incrementally built household dimension table."""
    keys = (gold.HOUSEHOLD_DIMENSION.id_column,)
    return AggregateTable(
        lake,
        ANSWER_SETS,
        keys,
        minima=("first_landed_at",),
        attributes=gold.QUESTION_NAMES,
    )


def match_counts(lake: Lake) -> AggregateTable:
    """Return the table of total and census-matched candidates per landing month, year and state."""
    return AggregateTable(lake, CENSUS_MATCHES, ("landing_month", "ano_prova", "state"))


def current_city_totals(lake: Lake) -> DataFrame:
    """Return the current output of `city_totals`, excluding cities with no remaining schools."""
    return (
        AggregateTable(lake, CITY_TOTALS, _CITY_YEAR_KEYS)
        .totals()
        .filter("schools > 0")
    )


def landing_volumes(
    lake: Lake, listing_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the file count, empty file count and total bytes per landing day and dataset."""
    files_df = listing_df.withColumn("name", base_name("file_path"))
    totals_df = files_df.groupBy(
        F.col("modified_at").cast("date").alias("landing_day"),
        F.coalesce(infer_dataset("name"), F.lit("unrecognised")).alias("dataset"),
    ).agg(
        F.count("*").alias("file_count"),
        F.expr("count_if(size_bytes = 0) AS empty_files"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    return write_stream_totals(lake, LANDING_VOLUMES, totals_df, every)


def mean_report(
    lake: Lake,
    exam_df: DataFrame,
    labels: CodeLists,
    report: AnswerReport,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the mean overall score per year and answer group."""
    answers_df = filter_eligible(exam_df).withColumn(
        "answer", labels.decoded(report.question)
    )
    grouped_df = answers_df.withColumn(report.name, report.group_of("answer", labels))
    scores_df = aggregate_by_mean(
        grouped_df.dropna(subset="answer"), ["ano_prova", report.name]
    )
    return write_stream_totals(lake, report_table(report), scores_df, every)


def exam_versions(
    lake: Lake, exam_df: DataFrame, labels: CodeLists, every: str | None = None
) -> StreamingQuery:
    """Append each delivered version of a record once, cleaned and graded like the silver table.

    Rows are deduplicated against the target table rather than in streaming state, which would grow
    without bound. Only the keys within the batch's years and `landed_at` range are read.
    """
    dedup_keys = ["nu_ano", "nu_inscricao", "landed_at"]

    def read_existing_versions(batch_df: DataFrame) -> DataFrame:
        years, earliest, latest = batch_df.selectExpr(
            "collect_set(nu_ano)", "string(min(landed_at))", "string(max(landed_at))"
        ).first()
        existing_df = lake.read(EXAM_VERSIONS).withColumnRenamed("ano_prova", "nu_ano")
        return existing_df.filter(
            F.col("nu_ano").isin(years) & F.col("landed_at").between(earliest, latest)
        )

    def append_new_versions(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            new_df, mode = (
                first_per_group(batch_df, dedup_keys, ["landed_at"]),
                "overwrite",
            )
            if lake.schema(EXAM_VERSIONS) is not None:
                new_df, mode = (
                    new_df.join(read_existing_versions(batch_df), dedup_keys, "anti"),
                    "append",
                )
            silver_df = silver.transform_candidates(new_df, labels, ["landed_at"])
            lake.write(silver_df, EXAM_VERSIONS, mode)

    # Shuffle after grading and before decoding, where the rows are narrowest.
    return for_each_batch(
        lake,
        EXAM_VERSIONS,
        silver.grade_answer_sheets(exam_df),
        append_new_versions,
        every,
    )


def city_totals(
    lake: Lake, census_df: DataFrame, layout: CensusLayout, every: str | None = None
) -> StreamingQuery:
    """Maintain school resource totals per city and year, using only each school's latest record.

    The latest counters of every school are stored, and each batch applies only its deltas to the
    totals. A correction therefore retracts the record it replaces, even if it moves a school to
    another city.
    """
    counters = layout.flag_counters
    schools_table = UpsertTable(
        lake, CURRENT_SCHOOLS, ("ano_censo", "co_entidade"), "landed_at"
    )
    totals_table = AggregateTable(lake, CITY_TOTALS, _CITY_YEAR_KEYS)
    count_columns = (yes_count(flags).alias(name) for name, flags in counters.items())
    counts_df = schools(census_df).select(
        *_CITY_YEAR_KEYS, "co_entidade", "landed_at", *count_columns
    )
    signed_sums = [
        F.expr("sum(sign) AS schools"),
        *(F.expr(f"sum(sign * {name}) AS {name}") for name in counters),
    ]

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        # Update the totals first: after the upsert, the batch would produce no deltas.
        with cached(batch_df):
            totals_table.add(
                schools_table.changes(batch_df)
                .groupBy(*_CITY_YEAR_KEYS)
                .agg(*signed_sums),
                batch_id,
            )
            schools_table.upsert(batch_df)

    return for_each_batch(lake, CITY_TOTALS, counts_df, update_totals, every)


def household_dimension(
    lake: Lake, exam_df: DataFrame, labels: CodeLists, every: str | None = None
) -> StreamingQuery:
    """Maintain `answer_sets`: each set's answers, first landing time and candidate count.

    Most sets are rare, so their cardinality grows with the input. They are therefore stored only in
    the table, not in streaming state. A batch never reads the existing sets.
    """

    def update_answer_sets(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*QUESTIONS).agg(
            F.min("landed_at").alias("first_landed_at"),
            F.count("*").alias("candidates"),
        )
        answer_sets(lake).add(
            gold.HOUSEHOLD_DIMENSION.with_id(labels.decode(counts_df)), batch_id
        )

    code_columns = (labels.listed(name).alias(name) for name in QUESTIONS)
    answers_df = filter_eligible(exam_df).select("landed_at", *code_columns)
    return for_each_batch(lake, ANSWER_SETS, answers_df, update_answer_sets, every)


def census_matches(
    lake: Lake, exam_df: DataFrame, census_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `match_counts` by looking up each candidate's city in the census.

    Each batch is pre-aggregated by city, so large cities don't skew the join and no broadcast is
    needed. City-level counts are not stored. The census is read once, when the job starts.
    """
    join_keys = ["ano_prova", "city", "state"]
    census_cities_df = schools(census_df, "ano_prova").select(join_keys).distinct()
    lookup_df = materialize(census_cities_df).withColumn("known", F.lit(True))
    landing_month = F.trunc(F.col("landed_at").cast("date"), "month").alias(
        "landing_month"
    )
    counts_table = match_counts(lake)

    def update_match_counts(batch_df: DataFrame, batch_id: int) -> None:
        city_counts_df = (
            batch_df.groupBy(batch_df.columns)
            .count()
            .join(lookup_df, join_keys, "left")
        )
        sums = F.sum("count").alias("candidates"), F.expr(
            "sum(if(known, count, 0)) AS matched"
        )
        counts_table.add(
            city_counts_df.groupBy(*counts_table.keys).agg(*sums), batch_id
        )

    return for_each_batch(
        lake,
        CENSUS_MATCHES,
        filter_eligible(exam_df).select(landing_month, *join_keys),
        update_match_counts,
        every,
    )
