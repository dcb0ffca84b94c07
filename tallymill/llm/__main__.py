"""Command-line entry point: ``python -m tallymill.llm <query> --input ... --output ...``."""

import argparse
from collections.abc import Sequence

from tallymill.llm import queries
from tallymill.scratch import scratch_space
from tallymill.session import start_session
from tallymill.storage import child

QUERIES = (
    queries.page_texts,
    queries.language_report,
    queries.near_duplicate_report,
    queries.contamination_report,
    queries.personal_data_report,
    queries.secret_report,
    queries.formatted_turns,
    queries.nearest_vectors,
    queries.ordered_packing_manifest,
    queries.token_matrix_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result to a new Parquet folder named after the query."""
    parser = argparse.ArgumentParser(
        prog="tallymill.llm", description="Training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="where the new folders go"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    query, options = args.query, {}
    if query is queries.token_matrix_manifest:
        options["output"] = child(args.output, "token_matrices")
    spark = start_session(query.__name__)
    with scratch_space(spark):
        result_df = query(spark, args.input, **options)
        result_df.write.parquet(child(args.output, query.__name__))


if __name__ == "__main__":
    main()
