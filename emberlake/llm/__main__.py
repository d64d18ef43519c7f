"""Run a ready-made corpus query on a folder of input tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from emberlake.llm import queries
from emberlake.scratch import working_tables
from emberlake.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.benchmark_leaks,
        queries.domain_mixture,
        queries.embedding_dedup,
        queries.jaccard_components,
        queries.language_id,
        queries.line_chunk_dedup,
        queries.secret_scan,
        queries.stratified_shards,
        queries.substring_dedup,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named query, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        prog="python -m emberlake.llm", description=__doc__
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = spark or build_session("emberlake-corpus")
    with working_tables(spark):
        QUERIES[args.name](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
