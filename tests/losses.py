"""Simulate executor loss by removing shuffle map output from a running query."""

from __future__ import annotations

from collections.abc import Callable
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> None:
    """Assert that results are unchanged when each shuffle loses a map output before it is read."""
    expected = [row.asDict(True) for row in query().collect()]
    tracker = _ShuffleTracker(spark)
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_after_loss(df: DataFrame) -> DataFrame:
        # A lazy checkpoint runs the shuffle map stages now but defers reading them until first use.
        checkpoint_df = original_checkpoint(df, eager=False)
        tracker.damage_new()
        checkpoint_df.count()
        return checkpoint_df

    with patch.object(dataframe_cls, "checkpoint", checkpoint_after_loss):
        result = query()
        result.collect()
    tracker.damage_new()
    assert tracker.damaged
    assert_same_rows([row.asDict(True) for row in result.collect()], expected)


class _ShuffleTracker:
    def __init__(self, spark: SparkSession) -> None:
        self._tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
        self._seen, self.damaged = self._numbers(), 0

    def damage_new(self) -> None:
        for shuffle_id in self._numbers() - self._seen:
            self._seen.add(shuffle_id)
            status = self._tracker.shuffleStatuses().get(shuffle_id)
            map_statuses = (
                list(status.get().mapStatuses()) if status.isDefined() else []
            )
            if map_statuses and map_statuses[0] is not None:
                status.get().removeMapOutput(0, map_statuses[0].location())
                self._tracker.incrementEpoch()
                self.damaged += 1

    def _numbers(self) -> set[int]:
        return set(
            map(int, self._tracker.shuffleStatuses().keySet().mkString(" ").split())
        )
