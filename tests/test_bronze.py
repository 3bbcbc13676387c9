"""Tests for loading raw files through bronze to silver. All files, even corrupt ones, are synthetic."""

from __future__ import annotations

import csv
from collections import defaultdict
from pathlib import Path

import pytest

from lakemart.audits.files import QUARANTINE, quarantine
from lakemart.functions.checks import WrongYearError
from lakemart.layouts import ITEMS, NEW_EXAM, OLD_EXAM
from lakemart.plans import bronze, catalog, delivery, silver
from lakemart.sources import lines as delivered
from lakemart.sources import raw_bytes
from lakemart.sources.bronze import BronzeFiles
from lakemart.sources.filesystem import FileSystem
from lakemart.sources.lake import Lake
from tests.odd_rows import exam_line
from tests.support import (
    assert_same_rows,
    data_files,
    sample,
    table_of,
    collect_sorted_tuples,
)

LINES_SCHEMA = "file_name string, line_no long, line_bytes binary"


def make_lines_df(spark, files: dict[str, list[bytes]]):
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return table_of(spark, LINES_SCHEMA, *reversed(rows))


def write_bronze_csv(lake, dataset: str, file_name: str, rows: list) -> None:
    path = Path(lake.base, "bronze", dataset, file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="latin-1", newline="") as file:
        csv.writer(file, delimiter=";").writerows(rows)


@pytest.fixture
def files(lake, small):
    return BronzeFiles(lake, small.labels, small.census_layout)


@pytest.mark.parametrize("storage", ["mounted disk", "relinking", "object store"])
def test_ingest_preserves_bytes_and_line_order(spark, lake, monkeypatch, storage):
    lake.files.is_mounted = storage == "mounted disk"
    if storage == "object store":
        monkeypatch.setattr(FileSystem, "can_relink", lambda self, path: False)
    numeric_lines = (b"%d" % number for number in range(30))
    lines = [b"HEAD", b"", b"S\xe3o;\xff\r", b"same", b"same", *numeric_lines, b""]
    lines_by_file = {
        "A  ENEM*[2019]%.CSV": lines,
        "itens 1": [b"x"],
        "ITENS_1": [b"y"],
        "note": [b""],
    }

    for _ in range(2):
        bronze.ingest(lake, make_lines_df(spark, lines_by_file), lines_per_piece=3)

    target_path = "bronze/enem/a_enem*[2019]%.csv"
    expected = b"".join(x + b"\n" for x in lines)
    stored_paths = [
        path for path in Path(lake.base, "bronze").rglob("*") if path.is_file()
    ]
    assert stored_paths == [Path(lake.base, target_path)]
    assert stored_paths[0].read_bytes() == expected
    assert collect_sorted_tuples(lake.read(bronze.STORED_FILES)) == [
        ("A  ENEM*[2019]%.CSV", "enem", target_path, len(lines), len(expected))
    ]
    assert collect_sorted_tuples(lake.read(bronze.INGEST_ERRORS)) == [
        ("ITENS_1", "shared target"),
        ("itens 1", "shared target"),
        ("note", "unrecognised"),
    ]


LANDED_FILES = {
    "Enem  2019+é%41.csv": b"S\xe3o\n\n"
    + b"".join(b"%d\n" % number for number in range(400)),
    "enem_line_ends.csv": b"HEAD\r\n1;MT;77;a\rb\r\n\r\n2;MT;78;B",
    "enem_marked.csv": b"\xef\xbb\xbfHEAD\nopen",
    "enem_empty.csv": b"",
    "itens.csv": b"\xef\xbb\xbfHEAD\n" + b"x" * 300 + b"\nlast\n",
    "_enem_hidden.csv": b"\n" + b"x" * 98 + b"\n\n" + b"y" * 300 + b"\nz\n",
    ".itens_hidden.csv": b"\xef\xbb\xbfHEAD\r\nopen",
}


def write_landing_files(folder: Path, files: dict[str, bytes]) -> str:
    folder.mkdir(parents=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in folder.rglob("*") if path.is_file()
    }


def with_bronze_names(files: dict[str, bytes]) -> dict[str, bytes]:
    return {name.lower().replace("  ", "_"): content for name, content in files.items()}


def test_files_read_in_splits_are_stored_byte_for_byte(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_bytes, "SPLIT_BYTES", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 100)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    landing_dir = write_landing_files(
        tmp_path / "landing", LANDED_FILES | {"enem.zip": b"x", ".itens.csv.crc": b"x"}
    )

    lines_df = delivered.read_file_lines(session, landing_dir)
    assert lines_df.filter("line_bytes = binary('last')").first().line_no == 3
    bronze.ingest(
        Lake(session, str(tmp_path)), lines_df, "csv", strict=True, lines_per_piece=150
    )
    assert read_folder_contents(tmp_path / "bronze") == with_bronze_names(LANDED_FILES)


def test_move_leaves_each_file_in_exactly_one_folder(lake):
    unmoved_files = {
        "enem.zip": b"a\nb\n",
        "notes.csv": b"",
        "ENEM 1.csv": b"x",
        "enem_1.csv": b"y",
    }
    landing_dir = Path(
        write_landing_files(
            Path(lake.path(bronze.LANDING)), LANDED_FILES | unmoved_files
        )
    )
    for _ in range(2):
        bronze.move_landed_files(lake, "csv")

    assert (
        read_folder_contents(landing_dir),
        read_folder_contents(Path(lake.base, "bronze")),
    ) == (unmoved_files, with_bronze_names(LANDED_FILES))
    assert dict(
        collect_sorted_tuples(lake.read(bronze.INGEST_ERRORS))
    ).keys() == unmoved_files.keys() - {"enem.zip"}
    assert collect_sorted_tuples(catalog.folder_inventory(lake)) == [
        ("bronze/censo-escolar", 0, 0, 0),
        ("bronze/enem", 5, 400 + 2 + 1 + 0 + 3, 1495 + 30 + 12 + 0 + 404),
        ("bronze/itens-prova", 2, 3, 314 + 13),
        ("transient", 4, 1, 6),
    ]


def test_landed_files_are_listed_and_moved_on_executors(lake, monkeypatch):
    marker_files = {"_SUCCESS": b"", ".enem.csv.crc": b"x"}
    landing_dir = Path(
        write_landing_files(
            Path(lake.path(bronze.LANDING)), LANDED_FILES | marker_files
        )
    )
    for name in ("delivered_sizes", "_publish"):
        monkeypatch.setattr(
            bronze, name, lambda *_: pytest.fail("This is work for tasks")
        )
    bronze.move_landed_files(lake, strict=True)
    assert (
        read_folder_contents(landing_dir),
        read_folder_contents(Path(lake.base, "bronze")),
    ) == (marker_files, with_bronze_names(LANDED_FILES))


def test_files_are_moved_when_executors_cannot_access_storage(lake, monkeypatch):
    assert not raw_bytes.is_reachable("unknown://store/landing")
    monkeypatch.setattr(bronze, "is_reachable", lambda _: False)
    write_landing_files(Path(lake.path(bronze.LANDING)), LANDED_FILES)
    bronze.move_landed_files(lake, strict=True)
    assert read_folder_contents(Path(lake.base, "bronze")) == with_bronze_names(
        LANDED_FILES
    )


def test_move_is_idempotent_but_raises_on_missing_file(spark, tmp_path):
    def move_file(name):
        row = f"file:{tmp_path}/from/{name}", f"file:{tmp_path}/to/{name}"
        raw_bytes.move_files(
            spark.createDataFrame([row], "source string, target string")
        )

    write_landing_files(tmp_path / "from", {"a 100%.csv": b"x"})
    for _ in range(2):
        move_file("a 100%.csv")
    assert read_folder_contents(tmp_path / "to") == {"a 100%.csv": b"x"}
    with pytest.raises(Exception, match="FileNotFoundError"):
        move_file("lost.csv")


def test_landed_files_are_routed_by_name_and_left_in_place(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing" / "enem"
    landing_dir.mkdir(parents=True)
    for name in ("Itens  2019.CSV", "other.csv", "enem.zip"):
        (landing_dir / name).write_text("abc")
    (landing_dir / "_enem.csv").touch()

    with pytest.raises(bronze.RejectedFilesError, match="1 files"):
        bronze.plan_moves(
            lake, bronze.list_landed_files(spark, str(landing_dir.parent)), strict=True
        )

    assert collect_sorted_tuples(lake.read(bronze.MOVE_PLAN).drop("file_path")) == [
        (None, None, False, 3),
        ("enem", "bronze/enem/_enem.csv", True, 0),
        ("itens-prova", "bronze/itens-prova/itens_2019.csv", True, 3),
    ]
    assert lake.read(bronze.ROUTING_ERRORS).first().file_path.endswith("other.csv")
    assert catalog.folder_size(spark, str(landing_dir), "kb").first().size == 9 / 1024


@pytest.mark.parametrize("table", silver.TABLES, ids=lambda table: table.name)
def test_silver_from_bronze_files_matches_silver_from_tables(lake, small, files, table):
    layouts = {
        silver.EXAM: {"exam_candidates": NEW_EXAM, "exam_candidates_old": OLD_EXAM},
        silver.CENSUS: {"school_census": sorted(small.census_layout.fields)},
        silver.ITEMS: {"exam_items": ITEMS},
    }
    for source_table, fields in layouts[table].items():
        rows_by_file = defaultdict(list)
        for row in sample(source_table).to_pylist():
            name = row.get("nu_ano") or row.get("nu_ano_censo") or row["file_name"]
            rows_by_file[name].append([row[field] for field in fields])
        for name, rows in rows_by_file.items():
            write_bronze_csv(
                lake, table.name, f"[{name}].csv", [map(str.upper, fields), *rows]
            )

    years = ["2016", "2019"]
    for year in years:
        silver.load(lake, table, files, [year])
    assert_same_rows(
        lake.read_complete(table), silver.build_table_rows(table, small, years)
    )


def test_each_census_file_is_parsed_with_its_own_header(lake, files):
    write_bronze_csv(
        lake,
        "censo-escolar",
        "a_2019.csv",
        [["SG_UF", "X", "co_entidade"], ["XA", 1, "07"]],
    )
    write_bronze_csv(
        lake,
        "censo-escolar",
        "b_2019.csv",
        [["CO_ENTIDADE", "NU_ANO_CENSO"], [8, 2019]],
    )
    census_df = files.census().select("nu_ano_censo", "co_entidade", "sg_uf")
    assert collect_sorted_tuples(census_df) == [
        ("2019", "07", "XA"),
        ("2019", "8", None),
    ]


def test_file_with_wrong_year_record_is_rejected(lake, files):
    write_bronze_csv(lake, "enem", "2019.csv", [["HEAD"], [1, 2019], [2, 2020]])
    write_bronze_csv(lake, "enem", "2020.csv", [["HEAD"], [3, 2020]])
    with pytest.raises(WrongYearError, match=r"2020 offered for \[2019\]"):
        silver.load(lake, silver.EXAM, files, files.years())
    assert lake.schema(silver.EXAM) is None


def test_missing_and_hidden_files_raise_descriptive_errors(spark, lake, files):
    write_bronze_csv(lake, "enem", "2019.csv", [["HEAD"]])
    with pytest.raises(FileNotFoundError, match="2020"):
        files.exam(["2019", "2020"])
    with pytest.raises(FileNotFoundError, match="2020"):
        delivered.read_exam(make_lines_df(spark, {"enem_2019": [b"HEAD"]}), "2020")
    write_bronze_csv(lake, "enem", "_2019.csv", [["HEAD"]])
    with pytest.raises(ValueError, match="_2019.csv"):
        files.exam()


def test_stored_and_delivered_dataset_sizes_match(lake, small):
    bronze.ingest(lake, small.lines())
    stored_lines_df = small.lines().join(
        lake.read(bronze.STORED_FILES), "file_name", "semi"
    )
    assert_same_rows(
        catalog.stored_dataset_sizes(lake),
        catalog.delivered_dataset_sizes(stored_lines_df),
    )


def test_quarantine_preserves_bytes_of_malformed_lines(spark, lake):
    quarantine(
        lake, make_lines_df(spark, {"itens_2019": [b"HEAD", b";" * 13, b"S\xe3o;\xff"]})
    )
    assert collect_sorted_tuples(
        lake.read(QUARANTINE).select("line_no", "line_bytes")
    ) == [(3, b"S\xe3o;\xff")]


def test_incremental_deliveries_do_not_lose_data(spark, lake, small):
    def load_files(**years_by_file: list) -> None:
        lines_by_file = {
            name: [
                b"HEAD",
                *(
                    exam_line(NEW_EXAM, nu_ano=y).encode() if y else b"cut"
                    for y in years
                ),
            ]
            for name, years in years_by_file.items()
        }
        delivery.load_delivery(
            lake, make_lines_df(spark, lines_by_file), small.labels, small.census_layout
        )

    load_files(enem_2019=[2019, None, 2019], enem_2020=[2020])
    partition_2019_files = data_files(f"{lake.path(silver.EXAM)}/ano_prova=2019")
    load_files(enem_2020=[None, 2020, 2020, 2020])
    bronze_snapshot = read_folder_contents(Path(lake.base, "bronze", "enem"))
    for years in ([2019, 2020], [2019, 2020], [None]):
        with pytest.raises(delivery.RejectedDeliveryError, match="enem_2019"):
            load_files(enem_2019=years, enem_2021=[2021])

    assert read_folder_contents(Path(lake.base, "bronze", "enem")) == bronze_snapshot
    assert partition_2019_files.items() < data_files(lake.path(silver.EXAM)).items()
    counts_df = lake.read_complete(silver.EXAM).groupBy("ano_prova").count()
    assert collect_sorted_tuples(counts_df) == [("2019", 2), ("2020", 3)]
    assert collect_sorted_tuples(
        lake.read(QUARANTINE).select("file_name", "line_no", "reason")
    ) == [
        ("enem_2019", 2, "too_few_fields"),
        ("enem_2019", 3, "too_few_fields"),
        ("enem_2019", 3, "wrong_year"),
        ("enem_2020", 2, "too_few_fields"),
    ]
