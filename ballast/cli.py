"""Momentum portfolio rebalancing on Spark."""

import argparse
import dataclasses
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from ballast.operators.broker import BlockedAccountError
from ballast.operators.orders import OrderTerms
from ballast.plans.daily import run_day
from ballast.plans.replay import backfill_allocations
from ballast.plans.warehouse import TABLES, Warehouse
from ballast.queries.catalog import QUERIES
from ballast.session import build_spark_session
from ballast.sources.inputs import InputTables
from ballast.strategy import Strategy


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command-line interface."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ballast").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except BlockedAccountError as error:
        raise SystemExit(f"ballast: {error}") from None


def _run_daily(options: argparse.Namespace) -> None:
    """Refresh the quote tables and publish a day's order tickets."""
    inputs, warehouse = _open_storage(options)
    strategy, terms = (
        _settings(settings_cls, options) for settings_cls in (Strategy, OrderTerms)
    )
    run = run_day(
        inputs, warehouse, options.day, strategy, terms=terms, strict=options.strict
    )
    if not run.loads:
        print(f"{run.day}: no session, nothing changed")
        return
    ticket_count, skipped_count = (
        warehouse[name].read([run.day]).count()
        for name in ("order_tickets", "skipped_accounts")
    )
    print(f"{run.day}: {ticket_count} tickets, {skipped_count} accounts skipped")


def _run_backfill(options: argparse.Namespace) -> None:
    """Backfill missing month-end allocations for each universe."""
    allocations = backfill_allocations(
        *_open_storage(options), _settings(Strategy, options)
    )
    print(f"{allocations.select('as_of').distinct().count()} month ends stored")


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query."""
    query = QUERIES[options.name]
    kwargs = {"output": options.output} if options.output else {}
    if not kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{options.name} publishes no tables; use --save to keep its result"
        )
    result = query(build_spark_session(), options.data, **kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _show_table(options: argparse.Namespace) -> None:
    """Print the first rows of a published table."""
    Warehouse(build_spark_session(), options.output)[options.table].read().show(
        truncate=False
    )


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    summaries = (
        f"{name:27}{query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )
    print("\n".join(summaries))


def _open_storage(options: argparse.Namespace) -> tuple[InputTables, Warehouse]:
    spark = build_spark_session()
    return InputTables(spark, options.data), Warehouse(spark, options.output)


def _settings(settings_cls: type, options: argparse.Namespace):
    try:
        return settings_cls(
            *(
                getattr(options, field.name)
                for field in dataclasses.fields(settings_cls)
            )
        )
    except ValueError as error:
        raise SystemExit(f"ballast: {error}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ballast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    daily = add_command("daily", _run_daily)
    backfill = add_command("backfill", _run_backfill)
    query = add_command("query", _run_query)
    show = add_command("show", _show_table)
    add_command("list", _list_queries)

    for command in (daily, backfill, query):
        command.add_argument("--data", required=True, help="folder of the input tables")
    for command in (daily, backfill, query, show):
        command.add_argument(
            "--output", required=command is not query, help="folder of published tables"
        )
    for command, settings_cls in (
        (daily, Strategy),
        (daily, OrderTerms),
        (backfill, Strategy),
    ):
        for field in dataclasses.fields(settings_cls):
            kwargs = (
                {"action": "store_true"} if field.type is bool else {"type": field.type}
            )
            flag = f"--{field.name.replace('_', '-')}"
            command.add_argument(
                flag, default=field.default, help="default: %(default)s", **kwargs
            )

    daily.add_argument(
        "--day", type=dt.date.fromisoformat, help="default: the latest bar's day"
    )
    daily.add_argument(
        "--strict", action="store_true", help="fail if any account is blocked"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--save", help="new folder to write the result to, instead of printing it"
    )
    show.add_argument("table", choices=TABLES)
    return parser
