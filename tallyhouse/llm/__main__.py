"""Command-line interface. See ``python -m tallyhouse.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import build_session

REPORTS = (
    queries.archived_pages,
    queries.benchmark_contamination,
    queries.document_shards,
    queries.language_predictions,
    queries.licence_findings,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.page_texts,
    queries.token_round_trip,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report and either preview its result or write it to Parquet."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description="Report on training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--result", help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(report=report)
    options = parser.parse_args(argv)

    result_df = options.report(
        SparkSession.getActiveSession() or build_session(), options.input
    )
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
