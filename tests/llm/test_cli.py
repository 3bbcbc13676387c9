"""End-to-end tests for the corpus CLI commands. All texts are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from lakemart.llm.cli import main
from lakemart.llm.tokens import resolve_tokenizer_path
from tests.llm.samples import random_text


@pytest.fixture
def run(spark, tmp_path):
    """A helper that runs a command on a path or a dict of columns and returns its output folder."""
    run_ids = count()

    def run_command(name, source, *options):
        output = tmp_path / f"{name}-{next(run_ids)}"
        if isinstance(source, dict):
            pq.write_table(pa.table(source), source := output.with_suffix(".parquet"))
        main([name, str(source), str(output), *map(str, options)])
        return output

    return run_command


def documents(*texts, **columns):
    return {"doc_id": range(len(texts)), "text": texts, **columns}


def column(folder, name, order_by="doc_id"):
    return pq.read_table(folder).sort_by(order_by)[name].to_pylist()


def test_saved_toxicity_model_filters_another_corpus(run, tmp_path):
    labels_path = tmp_path / "labels.parquet"
    pq.write_table(pa.table({"doc_id": range(80), "toxic": [0, 1] * 40}), labels_path)
    texts = (random_text(n, 20, 30) + " snorgle" * (n % 2) for n in range(80))
    model_path = run("fit-toxicity", documents(*texts), "--labels", labels_path)
    filtered_path = run(
        "drop-toxic", documents("w1 w2", "w1 snorgle", None), "--model", model_path
    )
    assert column(filtered_path, "doc_id") == [0, 2]


def test_commands_can_be_chained(run):
    passage = random_text("passage", 25)
    unique_texts = [random_text(n, 200) for n in range(2)]
    texts = [
        f"{unique_texts[0]} {passage}\nfooter",
        f"{unique_texts[1]} {passage}\nFooter",
    ]
    deduplicated_path = run("drop-copies", documents(*texts, texts[0].upper()))
    trimmed_path = run(
        "drop-lines", deduplicated_path, "--min-chars", 5, "--min-documents", 2
    )
    first, second = column(run("drop-passages", trimmed_path), "text")
    assert (first, second.strip()) == (texts[0], unique_texts[1])


def test_group_vectors(run):
    vectors = {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [0.0, 1.0], [9.0, 1.0]]}
    assert column(run("group-vectors", vectors), "component_id", "vec_id") == [1, 2, 1]


def test_like_option_makes_fingerprints_comparable_across_corpora(run):
    shared_text = random_text("shared", 400)
    first_path = run("fingerprint", documents(shared_text, random_text("other", 4000)))
    second_path = run(
        "fingerprint",
        documents(shared_text, random_text("plain", 4000, 9)),
        "--like",
        first_path,
    )
    first, second = (
        column(folder / "digests", "fingerprint")
        for folder in (first_path, second_path)
    )
    assert first[0] == second[0] and first[1] != second[1]


def test_mix_pack_and_shard(run):
    docs = documents(*[" a a a"] * 12, lang=["en", "de"] * 6, source=["web"] * 12)
    mixed_path = run(
        "mix", docs, "--targets", '{"lang": {"de": 1}, "source": 0.5}', "--strict"
    )
    assert column(mixed_path, "doc_id") == [1, 3, 5, 7, 9, 11]
    assert Counter(column(run("shard", mixed_path, "--shards", 3), "shard")) == {
        0: 2,
        1: 2,
        2: 2,
    }
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    packed_path = run(
        "pack", mixed_path, "--tokenizer", tokenizer_path, "--end-id", 0, "--tokens", 8
    )
    assert column(packed_path, "offsets", "sequence_id") == [[0, 4]] * 3


def test_archive_round_trips_and_rejects_overwrite(run, tmp_path):
    record = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\n\xff\x00!\r\n\r\n"
    )
    (crawl_path := tmp_path / "crawl.warc").write_bytes(record * 2)
    archive_path = run("archive", crawl_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["archive", str(crawl_path), str(archive_path)])
    files = run("restore", archive_path).glob("*.gz")
    assert b"".join(gzip.decompress(file.read_bytes()) for file in files) == record * 2
