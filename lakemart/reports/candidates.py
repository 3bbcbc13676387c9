"""Candidate reports computed from the raw exam records, without joining to the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.counting import count_equal
from lakemart.functions.literals import Value, literal
from lakemart.functions.recoding import recode_by_rules
from lakemart.layouts import ABSENT, EXPELLED, PRESENCE, PRESENT, QUESTIONS, SUBJECTS
from lakemart.operators.joins import lookup_join
from lakemart.operators.quantiles import quantiles, value_counts
from lakemart.operators.ranking import rank_from_counts
from lakemart.operators.structure import (
    melt,
    melt_by_position,
    map_positions_to_names,
    ensure_parallelism,
)
from lakemart.records import SCORES, candidates, filter_eligible
from lakemart.reports.overall import (
    RAW_SCORES,
    aggregate_by_quantile,
    aggregate_from_counts,
    mean_of,
)
from lakemart.session import materialize
from lakemart.sources.labels import CodeLists

# Upper bounds of the score bands.
SCORE_BANDS = (
    (400, "very low"),
    (500, "low"),
    (600, "middle"),
    (700, "high"),
    (1001, "very high"),
)
QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def band_counts(
    exam: DataFrame,
    rules: Sequence[tuple[Value, str]] = SCORE_BANDS,
    comparison: str = "<",
) -> DataFrame:
    """Count candidates by year, subject and score band, assigned by the first matching rule."""
    scores_df = melt(candidates(exam), ["ano_prova"], SCORES, "subject", "score")
    band = recode_by_rules("score", rules, comparison).cast("string").alias("band")
    return scores_df.groupBy("ano_prova", "subject", band).agg(
        F.count("*").alias("candidates")
    )


def state_distribution(exam: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of each subject's score by year and school state."""
    keys = ["ano_prova", "state", "subject"]
    scores_df = melt_by_position(
        filter_eligible(exam), ["ano_prova", "state"], RAW_SCORES, "subject", "value"
    )
    counts_df = scores_df.dropna(subset="value").groupBy(*keys, "value").count()
    extra_aggs = [
        F.expr("sum(count) AS scores"),
        F.expr("sum(value * count) / sum(count) AS mean_score"),
    ]
    quantile_specs = {name: ("count", fraction) for name, fraction in QUANTILES.items()}
    return map_positions_to_names(
        quantiles(counts_df, keys, quantile_specs, extra_aggs), "subject", SUBJECTS
    )


def scores_by_question(exam: DataFrame, labels: CodeLists) -> DataFrame:
    """Compute the median-based overall score by year, household question and answer in one scan.

    Each record explodes into 135 rows, so the aggregation runs on small integer codes that are
    decoded to labels afterwards.
    """
    encoded_df = filter_eligible(ensure_parallelism(exam)).withColumns(
        {name: labels.numbered(name) for name in QUESTIONS}
    )
    answers_df = melt_by_position(
        encoded_df, ["ano_prova", *RAW_SCORES], QUESTIONS, "question", "number"
    )
    scores_df = aggregate_by_quantile(
        answers_df.dropna(subset="number"), ["ano_prova", "question", "number"]
    )
    answer_labels = F.array(
        *(labels.label_of(name, "number").cast("string") for name in QUESTIONS)
    )
    answer = F.get(answer_labels, "question").alias("answer")
    decoded_df = scores_df.select("ano_prova", "question", answer, "candidates", "nota")
    return map_positions_to_names(decoded_df, "question", QUESTIONS)


def profile_subtotals(exam: DataFrame, labels: CodeLists) -> DataFrame:
    """Compute the overall score per year over a cube of sex, ethnic group and school type.

    `level` is a grouping ID bitmask: 4, 2 and 1 mark the respective dimension as rolled up.
    Subtotals are derived from the finest-grain counts, so the records are scanned and counted once.
    """
    aliases = {"tp_sexo": "sexo", "tp_cor_raca": "cor_raca", "tp_escola": "tipo_escola"}
    encoded_df = filter_eligible(exam).withColumns(
        {field: labels.numbered(field) for field in aliases}
    )
    base_counts_df = value_counts(encoded_df, ["ano_prova", *aliases], RAW_SCORES)
    grouping_cols = {
        field: F.expr(f"if((level & {bit}) = 0, {field}, NULL)")
        for field, bit in zip(aliases, (4, 2, 1))
    }
    keys = ["ano_prova", "level", *aliases]
    expanded_df = base_counts_df.withColumn(
        "level", F.expr("explode(sequence(0, 7))")
    ).withColumns(grouping_cols)
    counts_df = expanded_df.groupBy(*keys, "value").agg(
        *(F.sum(name).alias(name) for name in RAW_SCORES)
    )
    decoded_cols = (
        labels.label_of(field, field).alias(name) for field, name in aliases.items()
    )
    return aggregate_from_counts(counts_df, keys).select(
        "ano_prova", "level", *decoded_cols, "candidates", "nota"
    )


def national_ranks(exam: DataFrame) -> DataFrame:
    """Rank fully scored candidates by total score per year, nationally and by exam site state.

    Ranks are computed on the distinct totals and joined back to avoid sorting an entire year.
    """
    scored_df = (
        candidates(exam)
        .dropna(subset=RAW_SCORES)
        .selectExpr(
            "nu_inscricao",
            "ano_prova",
            # Wrap the state in a struct to make the join key null-safe.
            "struct(sg_uf_prova AS state) AS site",
            f"round({' + '.join(RAW_SCORES)}, 1) AS total",
        )
    )
    state_counts_df = scored_df.groupBy("ano_prova", "site", "total").agg(
        F.count("*").alias("weight")
    )
    national_counts_df = state_counts_df.groupBy("ano_prova", "total").agg(
        F.sum("weight").alias("weight")
    )
    national_ranks_df = rank_from_counts(
        national_counts_df, ["ano_prova"], "total"
    ).selectExpr(
        "ano_prova",
        "total",
        "above + 1 AS national_rank",
        "below / group_size AS share_below",
    )
    state_ranks_df = rank_from_counts(
        state_counts_df, ["ano_prova", "site"], "total"
    ).selectExpr("ano_prova", "site", "total", "above + 1 AS state_rank")
    rank_lookup_df = materialize(
        state_ranks_df.join(national_ranks_df, ["ano_prova", "total"])
    )
    rank_cols = ["total", "national_rank", "state_rank", "share_below"]
    ranked_df = lookup_join(scored_df, rank_lookup_df, ["ano_prova", "site", "total"])
    return ranked_df.select("nu_inscricao", "ano_prova", "site.state", *rank_cols)


def attendance(exam: DataFrame, labels: CodeLists) -> DataFrame:
    """Summarize registrants' attendance at the four papers by year, exam site state and income."""
    num_papers = len(PRESENCE)
    presence_counts_df = candidates(exam).withColumns(
        {
            name: count_equal(dict.fromkeys(PRESENCE, code))
            for name, code in (
                ("missed", ABSENT),
                ("sat", PRESENT),
                ("sent_out", EXPELLED),
            )
        }
    )
    outcome_rules = {
        "unclear": f"missed + sat + sent_out < {num_papers}",
        "expelled": "sent_out > 0",
        "present": f"sat = {num_papers}",
        "absent": f"missed = {num_papers}",
        "partly_present": "true",
    }
    when_clauses = " ".join(
        f"WHEN {rule} THEN {literal(name)}" for name, rule in outcome_rules.items()
    )
    return (
        presence_counts_df.withColumn("outcome", F.expr(f"CASE {when_clauses} END"))
        .groupBy(
            "ano_prova",
            F.col("sg_uf_prova").alias("state"),
            labels.decoded("q006").alias("renda_familiar"),
        )
        .agg(
            F.count("*").alias("registered"),
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in outcome_rules
            ),
        )
        .withColumn("absence_rate", F.expr("absent / registered"))
    )


def approx_scores_by_income(
    exam: DataFrame, labels: CodeLists, accuracy: int = 1000
) -> DataFrame:
    """Estimate the overall score by year and income from medians with rank error 1 / `accuracy`."""
    eligible_df = filter_eligible(exam).withColumn(
        "renda_familiar", labels.decoded("q006")
    )
    medians = [
        F.percentile_approx(score_col, 0.5, accuracy).alias(f"median_{subject}")
        for subject, score_col in SCORES.items()
    ]
    return (
        eligible_df.dropna(subset="renda_familiar")
        .groupBy("ano_prova", "renda_familiar")
        .agg(F.count("*").alias("candidates"), *medians)
        .withColumn("nota", mean_of(f"median_{subject}" for subject in SCORES))
    )
