"""Test that duplicate keys are counted exactly without creating an aggregation group per key."""

from collections import Counter

from scorebox.operators.audits import count_duplicate_keys
from scorebox.schemas import DELIVERY_KEY
from tests import builders as make
from tests.compare import rows_of
from tests.usage import collect_stage_metrics


def test_duplicate_count_shuffles_one_record_per_over(spark):
    duplicate_stats = count_duplicate_keys(
        make.make_deliveries_df(spark, *make.legal_deliveries(600)), DELIVERY_KEY
    )
    assert (
        max(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, duplicate_stats.collect)
        )
        == 100
    )
    assert rows_of(duplicate_stats) == [(600, 0, 0, True)]


def test_distinguishes_adjacent_null_and_boundary_keys(spark):
    numbers = [None, -(2**63), -9, -8, -1, 0, 1, 7, 8, 2**63 - 2, 2**63 - 1]
    rows = [
        (name, number)
        for name in (None, "a")
        for i, number in enumerate(numbers)
        for _ in range(i % 4 + 1)
    ]
    key_counts = Counter(rows).values()
    duplicate_stats = count_duplicate_keys(
        spark.createDataFrame(rows, "name string, number long"), ["name", "number"]
    )
    assert rows_of(duplicate_stats) == [
        (
            len(rows),
            len(rows) - len(key_counts),
            sum(count > 1 for count in key_counts),
            False,
        )
    ]
