"""Apply one corpus operator to its table, and print or save the result."""

import argparse
import inspect
from collections.abc import Sequence

from ballast.llm import queries
from ballast.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m ballast.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:30}{q.__doc__.splitlines()[0]}" for name, q in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save", help="new folder to write the result to, instead of printing it"
    )
    options = parser.parse_args(argv)
    result = QUERIES[options.name](build_session(), options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
