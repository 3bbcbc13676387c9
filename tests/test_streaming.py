"""Tests that streaming tables match their reference SQL despite late files, restarts and replays."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from lakemart.plans import gold
from lakemart.registry import all_queries
from lakemart.sources.lake import Lake
from lakemart.sources.tables import DeliveredTables
from lakemart.streaming import jobs, queries
from tests.odd_rows import LATE_LANDED_AT
from tests.support import (
    DEFAULT_LANDED_AT,
    TABLES,
    make_candidate,
    plan_of,
    sample,
    collect_sorted_tuples,
    write_tables,
)

STREAMS = [
    query for query in all_queries().values() if query.__module__ == queries.__name__
]


def deliver(
    source_dir: str, target_dir: Path, split_id: int, unsplit_tables: set[str]
) -> None:
    """Write one of two random splits of each table; `unsplit_tables` go entirely into split 0."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        row_splits = np.random.default_rng(3).integers(
            1 if name in unsplit_tables else 2, size=len(table)
        )
        (target_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.filter(row_splits == split_id),
            target_dir / f"{name}.parquet" / f"{split_id}.parquet",
        )


def delete_last_commit(lake: Lake) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = Path(lake.base).glob("transient/*-progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_decoded_answers_are_stored_but_never_shuffled(spark, small, monkeypatch):
    captured_writes, original_write = [], Lake.write

    def capture_write(lake, df, *args):
        captured_writes.append((df.columns, plan_of(df)))
        original_write(lake, df, *args)

    monkeypatch.setattr(Lake, "write", capture_write)
    totals_df = queries.stream_questionnaire_dimension(spark, small.folder)
    ((columns, batch_plan),) = captured_writes
    assert set(gold.QUESTION_NAMES) < set(columns)
    for plan in (batch_plan, plan_of(totals_df)):
        (shuffle_input,) = re.findall(
            r"^\(\d+\) Exchange\n(Input .*)", plan, re.MULTILINE
        )
        assert not any(name in shuffle_input for name in gold.QUESTION_NAMES)


def test_edge_case_answer_sets_are_preserved_across_batches_and_compaction(
    spark, lake, tmp_path
):
    # Synthetic label whose ID collides with that of a missing answer.
    labels = [
        {"field_name": q, "raw_code": "Z", "label_text": "null"}
        for q in ("q001", "q002")
    ]
    batches = [
        [make_candidate(1, landed_at=LATE_LANDED_AT)] * 2
        + [make_candidate(2, q001="Z"), make_candidate(3, q002="Z")],
        [],
        [
            make_candidate(4, q001="?"),
            make_candidate(5, q005=3, landed_at=LATE_LANDED_AT),
            make_candidate(6, q002="Z"),
        ],
        [make_candidate(7, sg_uf_esc=None)],
    ]
    for batch_index, batch in enumerate(batches):
        write_tables(
            tmp_path / f"delivery-{batch_index}",
            exam_candidates=batch,
            code_labels=labels,
        )
        source = DeliveredTables(spark, f"{tmp_path}/delivery-*")
        jobs.household_dimension(
            lake, source.exam_stream(), source.labels
        ).awaitTermination()

    table = jobs.answer_sets(lake)
    answer_columns = [
        gold.HOUSEHOLD_DIMENSION.attributes[name] for name in ("q001", "q002", "q005")
    ]
    for _ in range(2):
        assert collect_sorted_tuples(
            table.totals().select(*answer_columns, "first_landed_at", "candidates")
        ) == [
            (None, None, None, DEFAULT_LANDED_AT, 3),
            (None, None, 3, LATE_LANDED_AT, 1),
            (None, "null", None, DEFAULT_LANDED_AT, 2),
            ("null", None, None, DEFAULT_LANDED_AT, 1),
        ]
        table.compact()


def test_running_stream_ingests_new_files_on_arrival(spark, lake, tmp_path):
    listing = sample("landing_files")
    folder = tmp_path / "landing_files.parquet"
    folder.mkdir()
    stream_df = DeliveredTables(spark, str(tmp_path)).landing_files_stream()
    query = jobs.landing_volumes(lake, stream_df, every="100 milliseconds")
    try:
        for batch_number, batch in enumerate((listing[:10], listing[10:20]), start=1):
            pq.write_table(batch, tmp_path / "unfinished")
            (tmp_path / "unfinished").rename(folder / f"{batch_number}.parquet")
            query.processAllAvailable()
            totals_df = lake.read(jobs.LANDING_VOLUMES).groupBy().sum("file_count")
            assert totals_df.first()[0] == 10 * batch_number
    finally:
        query.stop()
