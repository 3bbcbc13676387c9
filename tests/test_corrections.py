"""Test that the change log shuffles only corrected records and tolerates prefilter false positives."""

from __future__ import annotations

from datetime import datetime

import pytest

from lakemart.audits.corrections import build_change_log
from lakemart.operators import joins
from tests.support import track_bytes_shuffled, table_of, collect_sorted_tuples

MARCH, APRIL, MAY = (datetime(2022, month, 1) for month in (3, 4, 5))


def test_uncorrected_record_payloads_are_not_shuffled(spark):
    session, num_keys = spark.newSession(), 5000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    # The synthetic text is long and random so that it dominates the record size.
    records_df = session.range(num_keys + 10).selectExpr(
        "'2019' AS nu_ano",
        f"string(id % {num_keys}) AS nu_inscricao",
        f"timestamp_seconds(id DIV {num_keys}) AS landed_at",
        "sha2(string(id), 512) || sha2(string(-id), 512) AS text",
    )
    with track_bytes_shuffled(session) as shuffle_bytes:
        change_log = build_change_log(records_df, "nu_ano", "nu_inscricao").collect()

    assert sorted(int(row.record_id) for row in change_log) == list(range(10))
    assert sum(shuffle_bytes) < 64 * num_keys


@pytest.mark.parametrize("all_pass", [False, True])
def test_change_log_handles_edge_cases_regardless_of_prefilter_selectivity(
    spark, monkeypatch, all_pass
):
    if all_pass:
        monkeypatch.setattr(joins, "SIEVE_PAGES", 1)
        monkeypatch.setattr(joins, "SIEVE_SLOTS", 1)
    versions_by_key = {
        ("2019", "corrected"): [(MAY, None), (MARCH, "a"), (APRIL, ""), (APRIL, "")],
        ("2020", "corrected"): [(MAY, "b")],
        ("2019", "repeated"): [(MARCH, "a")] * 2,
        ("2019", "unchanged"): [(MARCH, None), (APRIL, None)],
        ("2019", "one time"): [(None, "a"), (MARCH, "b")],
        ("2019", "two times"): [(None, "a"), (MARCH, "b"), (APRIL, "b")],
        ("2019", None): [(MARCH, "a"), (APRIL, "b")],
        (None, "no year"): [(MARCH, "a"), (APRIL, "b")],
    }
    records_df = table_of(
        spark,
        "nu_ano string, nu_inscricao string, landed_at timestamp_ntz, text string",
        *(
            (*key, *version)
            for key, versions in versions_by_key.items()
            for version in versions
        ),
    )
    assert collect_sorted_tuples(
        build_change_log(records_df, "nu_ano", "nu_inscricao")
    ) == [
        ("2019", "corrected", APRIL, "text", MARCH, "a", "", None, None),
        ("2019", "corrected", MAY, "text", APRIL, "", None, None, None),
        ("2019", "two times", MARCH, "text", None, "a", "b", None, None),
    ]
    assert build_change_log(records_df.limit(0), "nu_ano", "nu_inscricao").isEmpty()
