"""Run a corpus job on a directory of tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from strongroom.llm import jobs
from strongroom.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strongroom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            job.__module__ == jobs.__name__
            and "data_dir" in inspect.signature(job).parameters
        ):
            summary = inspect.getdoc(job).splitlines()[0]
            job_parser = subparsers.add_parser(
                name, help=summary, description=job.__doc__
            )
            job_parser.add_argument(
                "data_dir", help="the folder of NAME.parquet tables"
            )
            job_parser.add_argument("result", help="a new folder for the result")
            job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", False).getOrCreate()
    with scratch_scope(spark):
        args.job(spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
