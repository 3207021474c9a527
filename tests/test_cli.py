"""Tests for the CLI and the example job configs."""

import tomllib
import uuid
from pathlib import Path

import pytest

from changeflow import cli
from changeflow.config import start_job
from changeflow.plans.catalog import discover_jobs
from changeflow.plans.site import USERS, JobContext
from changeflow.sinks.folders import OutputFolder
from changeflow.sinks.messages import JsonLinesSink
from changeflow.sinks.tables import BatchTable
from changeflow.streaming.mirrors import Mirror
from tests.compare import assert_matches_sql

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
FOLDER_EXAMPLES = ("route_inserts", "replay", "listed_feeds")


@pytest.fixture
def example(odd_dir, tmp_path):
    """Return a function that rewrites an example config to use test paths and stop once caught up."""

    def write_config(name: str) -> Path:
        lines = (EXAMPLES_DIR / f"{name}.toml").read_text().splitlines()
        text = "\n".join(line for line in lines if not line.startswith("interval"))
        config_path = tmp_path / f"{name}.toml"
        config_path.write_text(
            text.replace("/lake/input", odd_dir).replace("/lake", str(tmp_path))
        )
        return config_path

    return write_config


def test_mirror_example_matches_reference_sql(spark, odd_dir, tmp_path, example):
    cli.main(["start", str(example("mirror"))])
    mirror = Mirror(spark, f"{tmp_path}/output/user_info", USERS)
    assert_matches_sql(mirror.read(), "mirror_table", odd_dir)


@pytest.mark.parametrize(
    ("name", "sink"),
    [
        ("compact_feed", JsonLinesSink),
        *((name, OutputFolder) for name in FOLDER_EXAMPLES),
    ],
)
def test_feed_examples_write_output_and_rejects(spark, tmp_path, example, name, sink):
    cli.main(["start", str(example(name))])
    (output_dir,) = (tmp_path / "output").iterdir()
    output = sink(spark, str(output_dir))
    assert output.read().count() > 0 and output.rejects().count() > 0


def test_database_example_reads_credentials_from_environment(
    spark, odd_dir, example, monkeypatch
):
    # Dummy credentials: Derby does not check passwords and gives each user their own schema.
    monkeypatch.setenv("DB_USER", "tester")
    monkeypatch.setenv("DB_PASSWORD", "unused")
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    credentials = {"user": "tester"}
    JobContext(spark, odd_dir).user_copy().limit(0).write.jdbc(
        url, "user_info2", properties=credentials
    )

    config = tomllib.loads(example("database_sync").read_text())
    config["source"] = {"type": "mysql", "path": f"{odd_dir}/mysql_feed.parquet"}
    config["startup"]["mode"], config["target"]["url"] = "earliest", url
    start_job(spark, **config).awaitTermination()
    replica_df = spark.read.jdbc(url, "user_info2", properties=credentials)
    assert_matches_sql(replica_df, "json_feed_mirror", odd_dir)


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        ("warehouse", {"load_deletes": True}),
        ("truncate_aware_mirror", {}),
        ("partial_update_mirror", {}),
        ("evolving_mirror", {}),
        ("shard_mirror", {}),
        (
            "normalized_mirror",
            {"formats": {"format.date": "yyyy"}, "decimals_as_double": True},
        ),
        ("full_feed", {"via": "topic_folders", "topic": "users"}),
        ("retract_feed", {}),
        ("landing", {}),
    ],
)
def test_other_job_kinds_run_on_json_feed(spark, odd_dir, tmp_path, kind, settings):
    path = f"{tmp_path}/target"
    start_job(
        spark,
        kind=kind,
        state_dir=f"{tmp_path}/state",
        source={"type": "mysql", "path": f"{odd_dir}/mysql_feed.parquet"},
        table={"db": USERS.db, "name": USERS.name, "columns": USERS.columns},
        startup={"mode": "timestamp", "epoch_millis": 1673926303000},
        target={"path": path, **settings},
    ).awaitTermination()
    table = BatchTable(spark, path)
    output_df = (
        table.stored() if table.last_batch() == 0 else OutputFolder(spark, path).read()
    )
    assert output_df.count() > 0


@pytest.mark.parametrize(
    ("section", "mistake", "error"),
    [
        ("startup", {"mode": "newest"}, "startup.mode must be one of"),
        ("startup", {"resume_at": {"log_pos": 4, "log_file": 1}}, "in that order"),
        ("table", {"keys": ["id"]}, "keys"),
        ("target", {"pth": "/elsewhere"}, "pth"),
    ],
)
def test_invalid_config_raises_descriptive_error(
    spark, example, section, mistake, error
):
    config = tomllib.loads(example("mirror").read_text())
    config[section] |= mistake
    with pytest.raises((TypeError, ValueError), match=error):
        start_job(spark, **config)


def test_builtin_jobs_can_be_listed_and_run(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "mirror_table" in capsys.readouterr().out
    cli.main(["run", "row_history", odd_dir, "--output", f"{tmp_path}/result"])
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/result"), "row_history", odd_dir)


def test_readme_lists_all_builtin_jobs():
    readme = (EXAMPLES_DIR.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in readme] == []
