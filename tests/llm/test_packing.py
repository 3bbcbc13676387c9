from __future__ import annotations

import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakemart.llm.bin_completion import best_fit_decreasing, pack_sizes
from lakemart.llm.packing import pack, assemble_sequences
from lakemart.llm.tokens import (
    CachedWordEncoder,
    tokenize_and_split,
    resolve_tokenizer_path,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_corpus,
    random_text,
    with_conflicting_columns,
)
from tests.support import table_of, collect_sorted_tuples

BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [*" \n\t\r.,'sl1é×÷ß_日😀 　\x85\x1c", "  ", "the", "'re", "<|endoftext|>"]


@cache
def encoders(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    return CachedWordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(text, name=BYTE_BPE):
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def optimal_bin_count(sizes, capacity):
    best = {0: (1, 0)}
    for mask in range(1, 1 << len(sizes)):
        candidates = (
            (*best[mask ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if mask >> n & 1
        )
        best[mask] = min(
            (bins, used + size) if used + size <= capacity else (bins + 1, size)
            for bins, used, size in candidates
        )
    return best[mask][0]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_cached_encoder_matches_reference_tokenizer(name, texts):
    ids, counts = encoders(name)[0].encode([text.encode() for text in texts])
    expected = [reference_token_ids(text, name) for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_bin_completion_is_optimal_and_improves_on_best_fit():
    rng, improved_count = random.Random(5), 0
    for _ in range(300):
        sizes = [
            rng.randint(rng.choice((1, 5, 6)), rng.choice((11, 14, 24)))
            for _ in range(10)
        ]
        bins = pack_sizes(sizes, 24, max_steps=10**6)
        assert sorted(sum(bins, ())) == sorted(sizes) and max(map(sum, bins)) <= 24
        assert len(bins) == optimal_bin_count(sizes, 24)
        improved_count += len(bins) < len(best_fit_decreasing(sizes, 24))
    assert improved_count


def test_zero_step_budget_returns_initial_solution():
    sizes = [51, 27, 26, 23, 23] * 60
    assert (len(pack_sizes(sizes, 100, 0)), len(pack_sizes(sizes, 100, 300))) == (
        110,
        90,
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [(n, random_text(n, n)) for n in range(60)] + [
        (70, " a" * 63),
        (71, " a" * 64),
    ]
    texts += [*EDGE_CASE_TEXTS[:-1], (72, random_text("long", 30_000))]
    pieces_df = tokenize_and_split(
        make_corpus(spark, texts), resolve_tokenizer_path(BYTE_BPE), 64, end_id=0
    )
    packed_df = pack(pieces_df, 64, group_pieces=500).cache()
    expected = Counter()
    for doc_id, text in texts:
        ids = [*reference_token_ids(text), 0]
        for piece_index, end in enumerate(
            range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        ):
            expected[
                doc_id, piece_index, max(end - 64, 0), *ids[max(end - 64, 0) : end]
            ] += 1

    tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *tokens[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    )
    lengths = list(map(len, tokens.values()))
    assert actual == expected
    assert max(lengths) == 64 and len(lengths) <= 1.01 * sum(lengths) / 64


def test_packing_is_independent_of_partitioning(spark):
    df = with_conflicting_columns(
        table_of(spark, "n long, length long", *((n, n % 9 + 1) for n in range(300)))
    )
    baseline_df, repartitioned_df = (
        pack(df.repartition(num_partitions), 10, group_pieces=64)
        for num_partitions in (1, 5)
    )
    assert collect_sorted_tuples(baseline_df) == collect_sorted_tuples(repartitioned_df)
    assert_columns_preserved(baseline_df, "offset")


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(table_of(spark, "length long", (None,), (0,), (10,), (11,)), 10)


def test_empty_table(spark):
    assert (
        pack(
            tokenize_and_split(
                make_corpus(spark, []), resolve_tokenizer_path(BYTE_BPE), 8, 0
            ),
            8,
        ).collect()
        == []
    )
