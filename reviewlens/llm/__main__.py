"""Run a corpus query on a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from reviewlens.llm import queries
from reviewlens.session import build_session

_QUERIES = (
    queries.license_scan,
    queries.url_verdicts,
    queries.archived_pages,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.pseudonymized_documents,
    queries.language_model_scores,
    queries.source_mix,
    queries.shard_places,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point of ``python -m reviewlens.llm``."""
    parser = argparse.ArgumentParser(prog="reviewlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "input", help="folder with documents, pages and benchmark as Parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
