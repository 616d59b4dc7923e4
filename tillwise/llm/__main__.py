"""Apply one corpus operator to a folder of tables and store its result as Parquet."""

import argparse
import inspect

from tillwise.llm.jobs import JOBS
from tillwise.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="tillwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the tables as NAME.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args()
    args.job(build_session(args.master), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
