"""``python -m roadledger.llm QUERY FOLDER OUTPUT`` runs one corpus query and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from roadledger.llm import queries
from roadledger.session import build_session
from roadledger.sources.scratch import scratch_scope

QUERIES = (
    queries.document_languages,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.deduplicated_lines,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.nearest_by_inner_product,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query, and remove its intermediate tables afterwards."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="roadledger.llm",
        description="Run one corpus query over a folder of tables.",
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("folder", help="the folder of Parquet input tables")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    options = parser.parse_args(argv)
    spark = build_session(options.master)
    with scratch_scope(spark):
        queries_by_name[options.query](spark, options.folder).write.parquet(
            options.output
        )


if __name__ == "__main__":
    main()
