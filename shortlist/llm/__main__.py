"""Run one of the corpus queries on a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from shortlist.llm import queries
from shortlist.session import build_session

QUERIES = (
    queries.bpe_round_trip,
    queries.exact_copies,
    queries.importance_resample,
    queries.manifest_audit,
    queries.nearest_embeddings,
    queries.packed_pieces,
    queries.page_texts,
    queries.quality_verdicts,
    queries.secret_report,
    queries.simhash_classes,
    queries.source_audit,
    queries.toxicity_scores,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m shortlist.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder with the tables as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"shortlist {args.query}")
    queries_by_name[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
