"""Load a delivery of raw files end to end: quarantine, bronze, silver and gold."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.audits.files import quarantine
from lakemart.functions.files import extract_year
from lakemart.layouts import CensusLayout
from lakemart.plans import bronze, gold, silver
from lakemart.session import run_concurrently
from lakemart.sources.bronze import BronzeFiles
from lakemart.sources.filesystem import HIDDEN_PREFIXES
from lakemart.sources.labels import CodeLists
from lakemart.sources.lake import Lake
from lakemart.sources.lines import IS_RECORD, with_file_metadata


class RejectedDeliveryError(ValueError):
    """Raised when a delivery would overwrite a stored file with an invalid one."""


def load_delivery(
    lake: Lake,
    lines: DataFrame,
    labels: CodeLists,
    layout: CensusLayout,
    name_pattern: str = "",
) -> None:
    """Ingest the valid lines of the matching files into bronze, then update silver and gold.

    Invalid lines are quarantined per delivery, so one bad record does not block a new file.
    Replacement files are validated more strictly: if one has a record from another year, or only
    invalid records, the delivery is rejected and nothing is replaced.

    Only the delivered years are reloaded, and only the gold tables that depend on them are rebuilt.
    Leading characters that would hide a file from Spark are stripped from its name.
    """
    lines = lines.filter(F.col("file_name").rlike(name_pattern))
    invalid_df = quarantine(lake, lines)
    _validate_replacements(
        lake, _strip_hidden_prefixes(lines), _strip_hidden_prefixes(invalid_df)
    )
    bronze.ingest(
        lake,
        _strip_hidden_prefixes(
            lines.join(invalid_df, ["file_name", "line_no"], "anti")
        ),
    )

    by_dataset = lake.read(bronze.STORED_FILES).groupBy("dataset")
    years = dict(by_dataset.agg(F.collect_set(extract_year("file_name"))).collect())
    source = BronzeFiles(lake, labels, layout)
    changed = [
        table
        for table in silver.TABLES
        if years.get(table.name) or not lake.schema(table)
    ]
    loads = [
        partial(silver.load, lake, t, source, sorted(years.get(t.name, [])))
        for t in changed
    ]
    run_concurrently(lake.spark, loads)
    builds = {silver.EXAM: gold.build_star, silver.CENSUS: gold.build_city_years}
    if all(map(lake.schema, gold.TABLES)):
        builds = {table: build for table, build in builds.items() if table in changed}
    run_concurrently(
        lake.spark, [partial(build, lake, labels) for build in builds.values()]
    )


def _strip_hidden_prefixes(lines: DataFrame) -> DataFrame:
    return lines.withColumn("file_name", F.ltrim("file_name", F.lit(HIDDEN_PREFIXES)))


def _validate_replacements(lake: Lake, lines: DataFrame, invalid_df: DataFrame) -> None:
    errors_df = invalid_df.groupBy("file_name").agg(
        F.count("*").alias("faults"), F.expr("any(reason = 'wrong_year') AS has_strays")
    )
    counts_df = lines.filter(IS_RECORD).groupBy("file_name").count()
    bad_files_df = with_file_metadata(
        errors_df.join(counts_df, "file_name").filter("has_strays OR faults = count")
    )
    targets = (
        row[0]
        for row in bad_files_df.select(
            bronze.target_path("file_name")
        ).toLocalIterator()
    )
    if existing := sorted(
        path for path in targets if lake.files.exists(f"{lake.base}/{path}")
    ):
        raise RejectedDeliveryError(
            f"Records of another year, or no sound ones, came for {existing}"
        )
