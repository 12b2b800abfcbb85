"""Run a corpus operator with its production settings: `python -m cinelake.llm QUERY --data IN --output OUT`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from cinelake.llm import queries
from cinelake.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.quality_scores,
        queries.rule_verdicts,
        queries.near_duplicates,
        queries.nearest_vectors,
        queries.source_mix,
        queries.packed_sequences,
        queries.document_shards,
        queries.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m cinelake.llm",
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of those below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of documents, labels, embeddings and pages",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
