"""Tests for the shared checkpoint directory and table metadata files."""

from types import SimpleNamespace

import pytest

from changeflow import storage
from changeflow.session import materialized, get_checkpoint_dir
from changeflow.sources.feeds import FileFeed
from changeflow.streaming.job import Job
from tests import samples


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    df = materialized(spark.range(3), "numbers")
    assert df.count() == 3
    assert all(
        f"{get_checkpoint_dir(spark).split(':')[-1]}/numbers-" in path
        for path in df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = f"{tmp_path.as_uri()}/value.json"
    storage.publish_json(spark, path, {"name": "李"})
    with pytest.raises(FileExistsError):
        storage.publish_json(spark, path, {})
    assert storage.read_json(spark, path) == {"name": "李"}
    assert storage.list_names(spark, str(tmp_path)) == ["value.json"]


def test_single_file_stream_ignores_sibling_files(spark, tmp_path):
    samples.append_rows(tmp_path, "mysql_feed", samples.messages(["wanted"]))
    samples.append_rows(tmp_path, "mysql_feed", samples.messages(["other"]))
    feed = FileFeed(f"{tmp_path}/mysql_feed.parquet/part-0000.parquet")
    collected_rows = []
    job = Job(spark, f"{tmp_path}/state")
    query = job.for_each_batch(
        feed.stream(spark), lambda df, _: collected_rows.extend(df.collect()), []
    )
    query.awaitTermination()
    assert [row.payload for row in collected_rows] == ["wanted"]
