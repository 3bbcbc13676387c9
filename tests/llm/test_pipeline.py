from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakemart.llm import recipe
from lakemart.llm.tokens import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import data_folder, sample, table_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, sample_folder, tmp_path):
    packed = corpus_pipeline.run(spark, sample_folder, str(tmp_path)).toPandas()
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    raw, non_toxic, trimmed, deduplicated, mixed = (
        table.to_pandas().set_index("doc_id")
        for table in (sample("documents", "sf0.01"), *tables)
    )
    assert all(tuple(table.column_names) == corpus_pipeline.COLUMNS for table in tables)

    labels = sample("labels", "sf0.01").to_pandas()
    retention_by_label = (
        labels.doc_id.isin(non_toxic.index).groupby(labels.toxic).mean()
    )
    assert retention_by_label[0] > 0.98 and retention_by_label[1] < 0.2
    assert set(trimmed.index) == set(non_toxic.index)
    assert (
        trimmed.n_chars.sum() == trimmed.text.str.len().sum() < non_toxic.n_chars.sum()
    )
    assert deduplicated.text.is_unique and not trimmed.text.is_unique
    assert (
        set(packed.doc_id)
        == set(mixed.index)
        < set(deduplicated.index)
        < set(raw.index)
    )
    assert mixed.text.equals(trimmed.text[mixed.index])
    assert packed.groupby("sequence_id").length.sum().max() <= 2048

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(recipe.TOKENIZER))
    for doc_id, ids in packed.sort_values("piece").groupby("doc_id").ids:
        *tokens, end_id = np.frombuffer(b"".join(ids), "<u4").tolist()
        assert (tokenizer.decode(tokens), end_id) == (mixed.text[doc_id], recipe.END_ID)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    rows = [
        (*row, *[("en", "web", 1), (None, None, None)][n % 2])
        for n, row in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = with_conflicting_columns(table_of(spark, SCHEMA, *rows))
    folder = data_folder("sf0.001")
    result = stage(spark, docs, folder)
    assert (
        name == "best_fit_packing" or tuple(result.columns) == corpus_pipeline.COLUMNS
    )
    assert set() < {row.doc_id for row in result.collect()} <= {row[0] for row in rows}
    assert stage(spark, docs.limit(0), folder).collect() == []
