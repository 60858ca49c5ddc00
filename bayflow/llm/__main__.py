"""Run one operator on a dataset with its production settings: ``python -m bayflow.llm QUERY``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bayflow.llm import queries
from bayflow.session import build_session

_QUERIES = (
    queries.predicted_languages,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.token_counts,
    queries.source_mixture,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="bayflow.llm", description="Apply a training-data operator to a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with documents.parquet and the query's other tables",
        )
        subparser.add_argument("--out", required=True, help="new folder for the result")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"bayflow {options.query.__name__}"
    )
    options.query(spark, options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
