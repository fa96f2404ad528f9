"""Apply one operator to a whole corpus: ``python -m threadmood.llm QUERY CORPUS OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from threadmood.llm import queries
from threadmood.runtime import start_session
from threadmood.sources.folders import materialize_table

QUERIES = (
    queries.quality_scores,
    queries.rule_verdicts,
    queries.document_languages,
    queries.personal_data_spans,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.language_model_scores,
    queries.token_lengths,
    queries.source_mix,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "threadmood.llm", description="Apply one corpus operator."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "corpus", help="folder of documents, labels and benchmark tables"
        )
        subparser.add_argument("output", help="folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    materialize_table(args.query(start_session("corpus"), args.corpus), args.output)


if __name__ == "__main__":
    main()
