"""Run a corpus query on a data folder, and show the result or write it to Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lintel.llm import queries
from lintel.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lintel.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder with each table as <name>.parquet"
    )
    parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"lintel {args.name}")
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
