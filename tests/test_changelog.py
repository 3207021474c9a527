"""Tests for changelog replay, checked against a sequential in-memory reference implementation."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from changeflow.model import TableSpec
from changeflow.operators import changelog, history, selection
from changeflow.plans.site import USERS, JobContext
from changeflow.sources.records import FlatRecordSource
from tests.compare import collect_sorted
from tests.samples import record

SEATS = TableSpec(
    "school", "seats", "class int, seat string, pupil string", ("class", "seat")
)


def decode_changes(spark, records, table=USERS):
    source = FlatRecordSource.at("unused", table)
    decoded_df = source.decode(spark.createDataFrame(records, source.feed.schema))
    return changelog.filter_valid_changes(decoded_df, table.key)


def replay_sequentially(records):
    state = {}
    for row in sorted(records, key=lambda row: (row["log_pos"], row["record_id"])):
        if row["before_id" if row["op"] == "d" else "after_id"] is None:
            continue
        if row["op"] in "ud":
            state.pop(row["before_id"], None)
        if row["op"] != "d":
            state[row["after_id"]] = row["after_name"]
    return sorted(state.items())


images = st.tuples(st.none() | st.integers(1, 3), st.none() | st.sampled_from("ab"))


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from("rcud"), st.integers(0, 5), images, images),
        max_size=20,
    )
)
def test_replay_equals_applying_changes_in_log_order(spark, changes):
    records = [record(record_id, *change) for record_id, change in enumerate(changes)]
    replayed_df = changelog.replay(decode_changes(spark, records), USERS.key)
    assert collect_sorted(replayed_df, "id", "name") == replay_sequentially(records)


def test_replay_handles_late_updates_key_changes_and_nulls(spark):
    records = [
        record(1, "d", 300, before=(2, "Bo")),
        record(2, "u", 200, before=(2, "Bo"), after=(2, "Bob")),
        record(3, "u", 210, before=(1, "Ada", 30, "Oslo"), after=(1, "Ada", 31, None)),
        record(4, "r", 4, after=(1, "Ada", 30, "Oslo")),
        record(5, "u", 500, before=(3, "Li"), after=(30, "Li")),
        record(6, "c", 400, after=(3, "Li")),
        record(7, "c", 4, after=(4, "Di"), log_file=1000000),
        record(8, "d", 700, before=(4,)),
    ]
    assert collect_sorted(
        changelog.replay(decode_changes(spark, records), USERS.key)
    ) == [
        (1, "Ada", 31, None),
        (4, "Di", None, None),
        (30, "Li", None, None),
    ]


def test_replay_ignores_partially_null_composite_key(spark):
    def build_seat_image(image, *values):
        return {
            f"{image}_{name}": value for name, value in zip(SEATS.schema.names, values)
        }

    records = [
        record(1, "c", 1, **build_seat_image("after", 1, "A", "Ada")),
        record(2, "c", 2, **build_seat_image("after", 2, "A", "Bo")),
        record(
            3,
            "u",
            3,
            **build_seat_image("before", 1, "A"),
            **build_seat_image("after", 1, "B", "Ada"),
        ),
        record(4, "d", 4, **build_seat_image("before", 2, None)),
    ]
    replayed_df = changelog.replay(decode_changes(spark, records, SEATS), SEATS.key)
    assert collect_sorted(replayed_df) == [(1, "B", "Ada"), (2, "A", "Bo")]


def test_replay_of_projected_changes_matches_projected_table(spark, odd_dir):
    changes_df = JobContext(spark, odd_dir).user_changes()
    projected_df = selection.project_images(changes_df, ["id", "city"], USERS.key)
    full_df = changelog.replay(changes_df, USERS.key)
    assert collect_sorted(changelog.replay(projected_df, USERS.key)) == collect_sorted(
        full_df, "id", "city"
    )
    with pytest.raises(ValueError, match="must keep the key"):
        selection.project_images(changes_df, ["city"], USERS.key)


def test_normalized_changelog_additions_minus_retractions_match_replay(spark, odd_dir):
    ctx = JobContext(spark, odd_dir)
    snapshot = ctx.user_snapshot
    changes_df = ctx.user_changes_since_snapshot()
    normalized_df = history.normalize_changelog(snapshot, changes_df)

    def select_image(image, excluded_op):
        value_columns = (f"{image}_{name}" for name in ("name", "age", "city"))
        return normalized_df.where(col("op") != excluded_op).select(
            "id", *value_columns
        )

    additions_df = snapshot.rows(spark).union(select_image("after", "d"))
    retractions_df = select_image("before", "c")
    assert collect_sorted(retractions_df.exceptAll(additions_df)) == []
    replayed_df = changelog.replay(
        snapshot.followed_by(changelog.deduplicate_log(changes_df)), USERS.key
    )
    assert collect_sorted(additions_df.exceptAll(retractions_df)) == collect_sorted(
        replayed_df
    )
