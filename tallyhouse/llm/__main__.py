"""Run a text operator on the tables in a directory and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import build_session

JOBS = (
    queries.page_texts,
    queries.page_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("output_dir", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
