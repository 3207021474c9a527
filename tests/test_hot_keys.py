"""Tests for hot key detection when key cardinality far exceeds the sketch capacity."""

from changeflow.operators.monitoring import find_hot_keys
from tests.compare import collect_sorted

# Key -1 is clustered in one range and key -2 is spread across all partitions. Each accounts for
# just over 1% of rows. Key -3 accounts for exactly 1%.
KEY = """
    CASE WHEN id <= 2000 THEN -1 WHEN id >= 198000 THEN -3 WHEN id % 97 = 0 THEN -2 ELSE id END
"""


def test_finds_keys_just_above_threshold_regardless_of_distribution(spark):
    image = f"named_struct('id', {KEY})"
    changes = spark.range(0, 200_000, numPartitions=40).selectExpr(
        "'u' AS op", f"{image} AS before", f"{image} AS after"
    )
    assert sorted(collect_sorted(find_hot_keys(changes, ["id"], 0.01))) == [
        (-2, 2021, 200_000),
        (-1, 2001, 200_000),
    ]
