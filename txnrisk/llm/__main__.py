"""Run a corpus query on a folder of input tables without modifying them."""

import argparse
from collections.abc import Sequence

from txnrisk.catalog import discover_named_queries
from txnrisk.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = discover_named_queries(["llm"])
    parser = argparse.ArgumentParser(prog="txnrisk.llm", description=__doc__)
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("input", help="folder that holds the tables as <name>.parquet")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    queries[args.name](build_session(args.name), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
