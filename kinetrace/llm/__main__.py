"""Command-line interface for the text queries: ``python -m kinetrace.llm <query> <data_dir> <output_path>``."""

import argparse
from collections.abc import Sequence

from kinetrace.llm import queries
from kinetrace.session import build_session
from kinetrace.sources.storage import scratch_scope

QUERIES = (
    queries.html_extraction,
    queries.quality_rules,
    queries.license_scan,
    queries.toxicity,
    queries.jaccard_components,
    queries.suffix_dedup,
    queries.decontamination,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.sharding,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write its result to a new Parquet table, and clean up its scratch tables."""
    parser = argparse.ArgumentParser(
        prog="kinetrace.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="a folder with documents, labels, benchmark and pages as .parquet",
        )
        subparser.add_argument("output_path", help="the new Parquet table to write")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        options.query(spark, options.data_dir).write.parquet(options.output_path)


if __name__ == "__main__":
    main()
