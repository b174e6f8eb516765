"""Runs one corpus query on a folder of tables and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tenderlake.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="tenderlake.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="QUERY", help="see below"
    )
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tenderlake").getOrCreate()
    queries_by_name[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
