"""Command-line interface for clustering, scoring and reporting on tables, and for running built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import flockwise as fw
from flockwise.jobs import (
    assigning,
    choosing,
    clustering,
    fitting,
    maintaining,
    preparing,
    reporting,
    scoring,
    streaming,
)
from flockwise.session import get_session

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        preparing,
        clustering,
        assigning,
        fitting,
        choosing,
        scoring,
        reporting,
        maintaining,
        streaming,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except ValueError as exc:
        parser.exit(2, f"refused: {exc}\n")


def _build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "source",
        help="a catalog table, a stored result, or any path if --format is given",
    )
    source_parser.add_argument(
        "--format", help="a Spark file format, such as parquet, csv or json"
    )
    source_parser.add_argument("--pk", default="pk_col", help="the key column")
    source_parser.add_argument(
        "--x", default="x_val", help="the first coordinate column"
    )
    source_parser.add_argument(
        "--y", default="y_val", help="the second coordinate column"
    )

    parser = argparse.ArgumentParser(prog="flockwise", description=fw.__doc__)
    commands = parser.add_subparsers(required=True)

    cluster = commands.add_parser(
        "cluster",
        parents=[source_parser],
        help="cluster a table into a new one, and score it",
    )
    cluster.add_argument("--k", type=int, required=True, help="the number of clusters")
    cluster.add_argument(
        "--into",
        required=True,
        help="the name of the result table, or a path with a slash in it",
    )
    cluster.set_defaults(command=_cluster)

    score = commands.add_parser(
        "score",
        parents=[source_parser],
        help="print the silhouette of a labelled table",
    )
    score.add_argument("--label", default="clust_id", help="the label column")
    score.set_defaults(command=_score)

    report = commands.add_parser(
        "report", help="store the score and the chart data of a stored result"
    )
    report.add_argument("result", help="the name or path of the result")
    report.add_argument("--into", required=True, help="the new folder for the report")
    report.add_argument(
        "--legends",
        nargs="*",
        default=[],
        help="the names of the clusters, from the first on",
    )
    report.set_defaults(command=_report)

    run = commands.add_parser("run", help="run a ready-made job on a folder of tables")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir", help="the folder that holds the Parquet tables")
    run.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    run.set_defaults(command=_run)

    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _get_spark_session() -> SparkSession:
    """Return the active SparkSession without reconfiguring it, or create one."""
    return SparkSession.getActiveSession() or get_session()


def _read_source(arguments: argparse.Namespace) -> DataFrame:
    if arguments.format is None:
        return fw.read_result(_get_spark_session(), arguments.source)
    return _get_spark_session().read.load(
        arguments.source, arguments.format, header=True, inferSchema=True
    )


def _cluster(arguments: argparse.Namespace) -> None:
    columns = arguments.pk, arguments.x, arguments.y
    _, score_df = fw.cluster_and_score(
        _read_source(arguments), *columns, arguments.k, arguments.into
    )
    score_df.show()


def _score(arguments: argparse.Namespace) -> None:
    fw.score_table(
        _read_source(arguments), arguments.pk, arguments.label, arguments.x, arguments.y
    ).show()


def _report(arguments: argparse.Namespace) -> None:
    fw.publish_report(
        _get_spark_session(),
        arguments.result,
        arguments.into,
        dict(enumerate(arguments.legends, 1)),
    ).score.show()


def _run(arguments: argparse.Namespace) -> None:
    result_df = JOBS[arguments.job](_get_spark_session(), arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28} {job.__doc__.splitlines()[0]}")
