"""Run a corpus query on a directory of tables, and show its result or write it as Parquet."""

import argparse
from collections.abc import Sequence

from tabforge.cli import get_module_queries, summary
from tabforge.llm import queries
from tabforge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="tabforge.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for name, query in queries_by_name.items():
        command = subparsers.add_parser(name, help=summary(query).replace("%", "%%"))
        command.add_argument(
            "--data", required=True, metavar="PATH", help="the folder of tables"
        )
        command.add_argument(
            "--output", metavar="PATH", help="a new folder for the result"
        )
    options = parser.parse_args(argv)
    result = queries_by_name[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
