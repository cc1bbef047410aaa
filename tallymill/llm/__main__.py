"""Command-line entry point that runs a corpus query and prints or writes its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallymill.llm import queries
from tallymill.session import get_session

_QUERIES = (
    queries.secret_spans,
    queries.near_duplicate_components,
    queries.toxicity_scores,
    queries.boilerplate_removal,
    queries.document_languages,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.sharded_documents,
    queries.token_counts,
    queries.quality_verdicts,
    queries.repaired_conversations,
    queries.conversation_prefixes,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in ``argv``. Print its first rows unless ``--output`` is given."""
    parser = argparse.ArgumentParser(
        "tallymill.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        docstring = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=docstring.partition("\n")[0]
        )
        subparser.add_argument(
            "--source", required=True, help="a folder of <name>.parquet tables"
        )
        subparser.add_argument("--output", help="a new Parquet folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(spark or get_session(), args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=40)


if __name__ == "__main__":
    main()
