"""Build and query a lake of exam and school census records."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lakemart.layouts import CensusLayout
from lakemart.models import essay
from lakemart.plans import (
    bronze,
    catalog,
    current,
    database,
    delivery,
    erasure,
    gold,
    refresh,
    reload,
    silver,
)
from lakemart.registry import all_queries
from lakemart.reports import star
from lakemart.session import build_session
from lakemart.sources.bronze import BronzeFiles, read_census_layout
from lakemart.sources.labels import CodeLists
from lakemart.sources.lake import Lake
from lakemart.sources.lines import read_file_lines
from lakemart.sources.tables import DeliveredTables
from lakemart.streaming import jobs

SILVER_TABLES = {"exam": silver.EXAM, "census": silver.CENSUS, "items": silver.ITEMS}
LISTINGS = {
    "schemas": catalog.schema_catalog,
    "storage": catalog.storage_report,
    "bronze": catalog.stored_dataset_sizes,
    "folders": catalog.folder_inventory,
    "rows": refresh.row_counts,
}
# How each streaming job starts, given the lake, the delivered tables and the trigger interval.
STREAMS = {
    "landing-volumes": lambda lake, tables, every: jobs.landing_volumes(
        lake, tables.landing_files_stream(), every
    ),
    "exam-versions": lambda lake, tables, every: jobs.exam_versions(
        lake, tables.exam_stream(), tables.labels, every
    ),
    "city-totals": lambda lake, tables, every: jobs.city_totals(
        lake, tables.census_stream(), tables.census_layout, every
    ),
    "computers-report": lambda lake, tables, every: jobs.mean_report(
        lake, tables.exam_stream(), tables.labels, star.COMPUTERS, every
    ),
    "household-dimension": lambda lake, tables, every: jobs.household_dimension(
        lake, tables.exam_stream(), tables.labels, every
    ),
    "census-matches": lambda lake, tables, every: jobs.census_matches(
        lake, tables.exam_stream(), tables.census(), every
    ),
}


@dataclass
class Commands:
    """One method per command. Its docstring is the help text, and a returned table is shown."""

    options: Namespace

    def route(self) -> DataFrame:
        """Plan the move of each landed file to the bronze folder of its dataset."""
        listing = bronze.list_landed_files(self._spark, self.options.landing)
        bronze.plan_moves(
            self._lake, listing, self.options.pattern, self.options.strict
        )
        return self._lake.read(bronze.MOVE_PLAN)

    def move(self) -> DataFrame:
        """Move files from the lake's folder transient/landing to bronze."""
        bronze.move_landed_files(self._lake, self.options.pattern, self.options.strict)
        return catalog.folder_inventory(self._lake)

    def ingest(self) -> DataFrame:
        """Store the delivered lines as bronze files, byte for byte."""
        bronze.ingest(
            self._lake, self._lines, self.options.pattern, self.options.strict
        )
        return self._lake.read(bronze.STORED_FILES)

    def silver(self) -> None:
        """Replace years of one silver table."""
        table = SILVER_TABLES[self.options.table]
        silver.load(self._lake, table, self._records, self.options.years)

    def gold(self) -> None:
        """Rebuild the four gold tables from silver, or add one exam year to the star."""
        if self.options.add_year:
            gold.add_year(self._lake, self._labels, self.options.add_year)
        else:
            gold.build(self._lake, self._labels)

    def refresh(self) -> DataFrame:
        """Rebuild all silver tables year by year, then gold."""
        years = self.options.years or self._records.years()
        refresh.refresh(self._lake, self._records, years, self.options.run_id)
        return refresh.row_counts(self._lake)

    def deliver(self) -> DataFrame:
        """Take the delivered lines through quarantine, bronze, silver and gold."""
        delivery.load_delivery(
            self._lake,
            self._lines,
            self._labels,
            self._census_layout,
            self.options.pattern,
        )
        return refresh.yearly_totals(self._lake)

    def reload(self) -> DataFrame:
        """Replace silver exam years from redelivered lines, refusing years with stray records."""
        outcomes = reload.reload_exam(self._lake, self._lines, self._labels)
        return reload.reload_summary(self._lake, outcomes)

    def upsert(self) -> None:
        """Apply the delivered exam records to the table of each candidate's current record."""
        table = current.current_candidates(self._lake)
        current.apply_delivery(table, self._tables.exam(), self._labels)
        if self.options.compact:
            table.compact()

    def erase(self) -> DataFrame:
        """Erase the listed candidates from the silver exam table and the star."""
        listed = self._spark.read.csv(self.options.candidates, header=True)
        before = erasure.control_totals(self._lake)
        erasure.erase_candidates(self._lake, listed, self._labels)
        return erasure.erasure_report(before, erasure.control_totals(self._lake))

    def publish(self) -> DataFrame:
        """Enter the gold tables in Spark's catalog under a database name."""
        names = database.publish(self._lake, self.options.database)
        return database.column_statistics(self._spark, names)

    def report(self) -> DataFrame:
        """Report the overall score by year and household answer, from the gold tables."""
        gold.register_views(self._lake)
        options = self.options
        if standard := star.ANSWER_REPORTS.get(options.question):
            if options.by or options.metric is not None:
                raise SystemExit("--by and --metric need a question, such as q006")
            return star.answer_report(self._spark, standard, self._labels)
        metric = "median" if options.metric is None else options.metric
        return star.score_report(self._spark, options.question, options.by, metric)

    def sql(self) -> DataFrame:
        """Run a SQL statement over the gold tables, such as enem_fact."""
        gold.register_views(self._lake)
        if self.options.database:
            database.publish(self._lake, self.options.database)
        return self._spark.sql(self.options.statement)

    def describe(self) -> DataFrame:
        """List the lake's schemas, table sizes, bronze datasets or row counts."""
        return LISTINGS[self.options.listing](self._lake)

    def forest(self) -> DataFrame:
        """Predict essay scores from the silver exam table, or time the fit on copies of it."""
        rows = essay.training_rows(self._lake.read_complete(silver.EXAM))
        if self.options.copies:
            return essay.scaling_report(rows, self.options.copies, self.options.repeats)
        return essay.predictions(rows)

    def stream(self) -> None:
        """Bring a streamed table up to date, or keep it so."""
        STREAMS[self.options.job](
            self._lake, self._tables, self.options.every
        ).awaitTermination()

    def query(self) -> DataFrame:
        """Run one of the one-call queries over the delivered tables."""
        return all_queries()[self.options.name](self._spark, self._tables.folder)

    def queries(self) -> None:
        """List the one-call queries."""
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")

    @cached_property
    def _spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def _lake(self) -> Lake:
        return Lake(self._spark, self.options.lake, self.options.namespace)

    @cached_property
    def _tables(self) -> DeliveredTables:
        if not self.options.tables:
            raise SystemExit(
                "This needs --tables, or the plain files that replace it; see --help"
            )
        return DeliveredTables.open(self._spark, self.options.tables)

    @cached_property
    def _labels(self) -> CodeLists:
        if self.options.labels:
            return CodeLists.of(
                self._spark.read.csv(self.options.labels, header=True, escape='"')
            )
        return self._tables.labels

    @cached_property
    def _census_layout(self) -> CensusLayout:
        if self.options.census_fields:
            return read_census_layout(self._spark, self.options.census_fields)
        return self._tables.census_layout

    @cached_property
    def _lines(self) -> DataFrame:
        if self.options.files:
            return read_file_lines(self._spark, self.options.files)
        return self._tables.lines()

    @cached_property
    def _records(self) -> BronzeFiles | DeliveredTables:
        if self.options.source == "tables" or (
            self.options.tables and not self.options.source
        ):
            return self._tables
        return BronzeFiles(self._lake, self._labels, self._census_layout)


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    result = options.run(Commands(options))
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def build_parser() -> ArgumentParser:
    lake, folder, names, lines, records, shown = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--namespace", default="", help="folder between the root and the layers"
    )
    folder.add_argument("--tables", help="folder of the delivered tables")
    tables = ArgumentParser(add_help=False, parents=[folder])
    tables.add_argument(
        "--labels", help="CSV file of code lists, in place of the table code_labels"
    )
    tables.add_argument(
        "--census-fields", help="file whose first line is the standard census header"
    )
    names.add_argument(
        "--pattern", default="", help="take only files whose name matches this"
    )
    lines.add_argument(
        "--files", help="folder of raw files, in place of the table raw_lines"
    )
    records.add_argument(
        "--source", choices=("tables", "bronze"), help="tables, if any are given"
    )
    records.add_argument(
        "--years", nargs="+", help="by default, all that the source holds"
    )
    shown.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    shown.add_argument("--rows", type=int, default=50, help="how many rows to show")

    parser = ArgumentParser(prog="lakemart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *shared: ArgumentParser) -> Callable:
        text = run.__doc__
        added = commands.add_parser(
            run.__name__, parents=shared, help=text, description=text
        )
        added.set_defaults(run=run)
        return added.add_argument

    option = command(Commands.route, lake, shown)
    option("landing", help="folder in which files land")
    option(
        "--pattern",
        default=bronze.CSV_NAME_PATTERN,
        help="regular expression for file names",
    )
    option("--strict", action="store_true", help="fail on a file of no known dataset")

    option = command(Commands.move, lake, names, shown)
    option("--strict", action="store_true", help="fail on a file that cannot be moved")

    option = command(Commands.ingest, lake, folder, lines, names, shown)
    option("--strict", action="store_true", help="fail on a file that cannot be stored")

    option = command(Commands.silver, lake, tables, records)
    option("table", choices=SILVER_TABLES)

    option = command(Commands.gold, lake, tables)
    option("--add-year", metavar="YEAR")

    option = command(Commands.refresh, lake, tables, records, shown)
    option("--run-id", help="give the same id again to resume a run that stopped")

    command(Commands.deliver, lake, tables, lines, names, shown)
    command(Commands.reload, lake, tables, lines, shown)

    option = command(Commands.upsert, lake, tables)
    option(
        "--compact",
        action="store_true",
        help="then rewrite the table without older versions",
    )

    option = command(Commands.erase, lake, tables, shown)
    option(
        "candidates", help="CSV file or folder with the columns nu_ano and nu_inscricao"
    )

    option = command(Commands.publish, lake, shown)
    option("database")

    option = command(Commands.report, lake, tables, shown)
    option(
        "question",
        help=f"{', '.join(star.ANSWER_REPORTS)}, or any question such as q002",
    )
    option("--by", help="a further attribute to group by, such as tipo_escola")
    option("--metric", type=_metric, help="median, mean, or a fraction such as 0.9")

    option = command(Commands.sql, lake, shown)
    option("statement")
    option("--database", help="first publish the tables under this name as well")

    option = command(Commands.describe, lake, shown)
    option("listing", choices=LISTINGS)

    option = command(Commands.forest, lake, shown)
    option(
        "--copies",
        type=int,
        nargs="+",
        help="time the fit on each of these numbers of copies",
    )
    option("--repeats", type=int, default=1, help="timed runs per number of copies")

    option = command(Commands.stream, lake, folder)
    option("job", choices=STREAMS)
    option(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )

    option = command(Commands.query, folder, shown)
    option(
        "name", choices=all_queries(), metavar="name", help="see the command 'queries'"
    )

    command(Commands.queries)
    return parser


def _metric(text: str) -> star.Metric:
    return text if text in ("median", "mean") else float(text)
