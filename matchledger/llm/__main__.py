"""Run one corpus query over a folder of tables: python -m matchledger.llm NAME --tables PATH"""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from matchledger.llm import queries
from matchledger.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    named = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="matchledger.llm", description=queries.__doc__
    )
    parser.add_argument("name", choices=named, metavar="NAME", help="%(choices)s")
    parser.add_argument(
        "--tables", required=True, metavar="PATH", help="a folder of NAME.parquet"
    )
    parser.add_argument("--output", metavar="PATH", help="write all rows as Parquet")
    args = parser.parse_args(argv)
    rows = named[args.name](
        SparkSession.getActiveSession() or start_session(), args.tables
    )
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show()


if __name__ == "__main__":
    main()
