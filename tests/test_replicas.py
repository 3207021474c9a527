"""Tests for reconciling a replica with its source table."""

from changeflow.operators import replicas
from changeflow.plans.site import USERS, JobContext
from tests.compare import collect_sorted

ADA, BO = ("Ada", 1, "Oslo"), ("Bo", None, None)

# Each case covers one key: (source row values, replica row values, whether they are in sync).
CASES = [
    ([ADA, BO], [BO, ADA], True),
    ([ADA, ADA], [BO, BO], False),
    ([ADA, ADA, BO], [ADA, BO, BO], False),
    ([ADA], [], False),
    ([("x", None, None)], [(None, None, "x")], False),
    ([("a1", 2, None)], [("a", 12, None)], False),
    ([(None, 1, None)], [("", 1, None)], False),
    ([(None, 1, None)], [("null", 1, None)], False),
    ([("é", 1, None)], [("e\N{COMBINING ACUTE ACCENT}", 1, None)], False),
]


def test_range_is_in_sync_only_when_rows_and_duplicate_counts_match(spark):
    def create_df(side: int):
        rows = [
            (i * 10 - 31, *row) for i, case in enumerate(CASES) for row in case[side]
        ]
        return spark.createDataFrame(rows, USERS.schema)

    comparison_df = replicas.compare_range_checksums(
        create_df(0), create_df(1), "id", width=10
    )
    assert collect_sorted(comparison_df) == [
        (i * 10 - 40, len(source), len(replica), in_sync)
        for i, (source, replica, in_sync) in enumerate(CASES)
    ]


def test_applying_repairs_makes_replica_match_source(spark, data_dir):
    ctx = JobContext(spark, data_dir)
    source_df = ctx.user_snapshot.rows(spark)
    replica_df = ctx.user_copy()
    repairs_df = replicas.compute_repair_changes(source_df, replica_df, USERS.key)
    repaired_df = replica_df.join(repairs_df, "id", "anti").union(
        repairs_df.where("op <> 'd'")[source_df.columns]
    )
    assert (
        collect_sorted(replica_df)
        != collect_sorted(source_df)
        == collect_sorted(repaired_df)
    )
