"""The command line: run jobs over a folder of tables and store their results."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillwise.jobs import JOBS
from tillwise.session import build_session
from tillwise.sources.outputs import get_submission_dir
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.store import Table
from tillwise.sources.tables import MULTI_LINE_SETTING, PATH_SETTING

# Subcommands for common workflows, mapped to their help text and the jobs they run.
COMMANDS = {
    "submit": (
        "recommend for the audience and write the submission",
        ["recommend_submission"],
    ),
    "mine": ("mine and save the companions ahead of scoring", ["companion_pairs"]),
    "prepare": (
        "clean the three main tables",
        ["prepare_articles", "prepare_customers", "prepare_purchases"],
    ),
    "explore": (
        "profile and study the three raw tables",
        [
            "profile_tables",
            "explore_articles",
            "explore_purchases",
            "explore_customers",
        ],
    ),
    "study": (
        "study your own choice of columns, percentiles and fences",
        ["study_chosen_columns"],
    ),
    "screen": (
        "compare delivered purchase files with the history",
        ["screen_deliveries"],
    ),
    "ingest": (
        "validate and store delivered records",
        ["ingest_article_csv", "ingest_customer_csv", "ingest_purchase_csv"],
    ),
    "erase": ("erase removed customers from the stored tables", ["erase_customers"]),
    "release": ("run or resume the weekly release", ["weekly_release"]),
}

_PUBLISHING_JOBS = {"recommend_submission", "write_submission", "weekly_release"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, reusing the ``spark`` session if one is provided."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return

    options = dict(args.set)
    try:
        kwargs_by_job = {
            name: _build_job_kwargs(JOBS[name], {**options, "work_dir": args.output})
            for name in args.jobs
        }
    except ValueError as error:
        parser.error(str(error))
    if unknown := options.keys() - {
        key for kwargs in kwargs_by_job.values() for key in kwargs
    }:
        parser.error(f"no such job option: {', '.join(sorted(unknown))}")
    if unknown := {*dict(args.table), *args.multi_line} - SCHEMAS.keys():
        parser.error(f"no such table: {', '.join(sorted(unknown))}")

    spark = spark or build_session(args.master, dict(args.conf))
    for table, path in args.table:
        spark.conf.set(PATH_SETTING.format(table), path)
    for table in args.multi_line:
        spark.conf.set(MULTI_LINE_SETTING.format(table), "true")
    for name, kwargs in kwargs_by_job.items():
        result_table = Table(spark, f"{args.output}/results/{name}")
        result_table.replace(JOBS[name](spark, args.input, **kwargs))
        print(f"{name}: {result_table.commits()[-1].path}")
        if name in _PUBLISHING_JOBS:
            print(
                f"submission: {get_submission_dir(spark, f'{args.output}/submission')}"
            )
        if args.show:
            result_table.read().show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--input",
        default=".",
        help="folder with the tables as NAME.parquet or NAME.csv",
    )
    parent_parser.add_argument(
        "--output",
        required=True,
        help="folder for results and for what later runs continue from",
    )
    parent_parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="N",
        help="print the first N rows of each result",
    )
    parent_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    repeatable = {
        "action": "append",
        "default": [],
        "type": _parse_assignment,
        "metavar": "NAME=VALUE",
    }
    parent_parser.add_argument(
        "--set",
        help="a keyword argument of the job, such as since=2020-09-16",
        **repeatable,
    )
    parent_parser.add_argument("--conf", help="a Spark setting", **repeatable)
    parent_parser.add_argument(
        "--table",
        help="a table that lies elsewhere, such as purchases=sales/all.csv",
        **repeatable,
    )
    parent_parser.add_argument(
        "--multi-line",
        action="append",
        default=[],
        metavar="NAME",
        help="a CSV table with line breaks in its fields",
    )

    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (description, jobs) in COMMANDS.items():
        subparsers.add_parser(
            name, help=description, parents=[parent_parser]
        ).set_defaults(jobs=jobs)
    run_parser = subparsers.add_parser(
        "run", help="run any jobs by name", parents=[parent_parser]
    )
    run_parser.add_argument("jobs", nargs="+", choices=JOBS, metavar="JOB")
    subparsers.add_parser("list", help="describe all jobs")
    return parser


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_job_kwargs(job: Callable, options: Mapping[str, str]) -> dict[str, object]:
    """Return the options the job accepts, converted to their annotated types. List values are comma-separated."""
    kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if name in options and parameter.default is not parameter.empty:
            value_type, *_ = typing.get_args(parameter.annotation) or [
                parameter.annotation
            ]
            convert = date.fromisoformat if value_type is date else value_type
            is_list = typing.get_origin(parameter.annotation) is Sequence
            text = options[name]
            kwargs[name] = (
                [convert(value) for value in text.split(",") if value]
                if is_list
                else convert(text)
            )
    return kwargs
