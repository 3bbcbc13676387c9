"""Tests that ranking, record linkage and model fitting give the same result after shuffle loss."""

from __future__ import annotations

import pytest

from lakemart.registry import all_queries
from tests.losses import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    "name", ["candidate_national_rank", "city_alias_groups", "city_adjusted_scores"]
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, small, name):
    assert_recovers_from_shuffle_loss(
        spark, lambda: all_queries()[name](spark, small.folder)
    )
