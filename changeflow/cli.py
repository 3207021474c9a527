"""Command-line interface to start a configured job, run a built-in job, or inspect a table."""

import argparse
import inspect
import tomllib
from collections.abc import Sequence
from pathlib import Path

from changeflow.config import start_job
from changeflow.plans.catalog import discover_jobs
from changeflow.session import build_session
from changeflow.sinks.tables import BatchTable


def _list_job_kinds(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    print(
        "\n".join(
            f"{name:33}{summary.replace('``', '')}"
            for name, summary in summaries.items()
        )
    )


def _run(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    accepts_work_dir = "work_dir" in inspect.signature(job).parameters
    job_kwargs = {"work_dir": arguments.work_dir} if accepts_work_dir else {}
    result_df = job(build_session(arguments.job), arguments.data_dir, **job_kwargs)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _run_job(arguments: argparse.Namespace) -> None:
    config = tomllib.loads(arguments.file.read_text(encoding="utf-8"))
    start_job(build_session(arguments.file.stem), **config).awaitTermination()


def _list_superseded_paths(arguments: argparse.Namespace) -> None:
    for path in BatchTable(build_session(), arguments.table).superseded():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "changeflow", description="Change data capture on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    start_parser = subparsers.add_parser(
        "start", help="start or resume the job that a TOML file describes"
    )
    start_parser.add_argument("file", type=Path)
    start_parser.set_defaults(command=_run_job)

    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_job_kinds
    )

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "--work-dir", help="where the job keeps its outputs and its progress"
    )
    run_parser.add_argument(
        "--output", help="a new folder for the result; by default a sample is shown"
    )
    run_parser.set_defaults(command=_run)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list what a table no longer needs"
    )
    superseded_parser.add_argument("table", help="a folder that has a _commits folder")
    superseded_parser.set_defaults(command=_list_superseded_paths)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)
