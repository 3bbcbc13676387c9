"""Out-of-time scoring: train on earlier years and score the latest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.sources.lake import distinct_years


def score_latest_year(
    df: DataFrame,
    fit: Callable[[DataFrame], Transformer],
    output_col: Column | str = "prediction",
) -> DataFrame:
    """Fit on all earlier years and return a `prediction` for each row of the latest year.

    `output_col` selects the prediction from the model's output. With fewer than two years there is
    no training data, so the result is empty.
    """
    years = distinct_years(df, "ano_prova")
    if len(years) < 2:
        scored_df, output_col = df.limit(0), F.lit(0.0)
    else:
        is_latest_year = F.col("ano_prova") == years[-1]
        scored_df = fit(df.filter(~is_latest_year)).transform(df.filter(is_latest_year))
    base_cols = ("nu_inscricao", "ano_prova", "label")
    return scored_df.select(*base_cols, output_col).toDF(*base_cols, "prediction")
