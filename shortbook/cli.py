"""Command-line interface to load and maintain a warehouse or run a predefined query."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from shortbook.market import Market
from shortbook.plans import loads, merges
from shortbook.plans.catch_up import catch_up
from shortbook.plans.extracts import extract_disclosures
from shortbook.plans.inputs import DownloadedFeeds, Feeds
from shortbook.plans.reviews import merge_reviewed_holders
from shortbook.queries.catalog import all_queries
from shortbook.scratch import scratch_scope
from shortbook.session import build_session
from shortbook.streaming import activity, downloads, prices, records
from shortbook.streaming.runner import Pace
from shortbook.warehouse import layouts
from shortbook.warehouse.constraints import ConstraintViolation
from shortbook.warehouse.layouts import POSITIONS, TableSpec
from shortbook.warehouse.store import Warehouse

_MARKET_ARGUMENTS = {
    "--exchange": {"help": "the exchange code under which tickers are looked up"},
    "--security-type": {
        "help": "the kind of security under which tickers are looked up"
    },
    "--suffix": {"help": "what follows a ticker in the price feed's symbols"},
    "--index-symbol": {
        "help": "the feed's symbol of the index whose days are the trading calendar"
    },
    "--index-label": {"help": "the ticker under which that index is stored"},
    "--history-start": {
        "type": date.fromisoformat,
        "help": "the first day of the history, as yyyy-MM-dd",
    },
}
_ARGUMENTS = {
    "data": {"help": "the folder that holds the feeds"},
    "warehouse": {"help": "the warehouse's folder"},
    "inbox": {"help": "the folder in which Parquet files of raw disclosures arrive"},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of the names that `list` prints",
    },
    "statement": {"help": "Spark SQL over the warehouse's tables"},
    "bounds": {
        "nargs": 2,
        "type": date.fromisoformat,
        "help": "two days as yyyy-MM-dd, in either order",
    },
    "end": {"type": date.fromisoformat, "help": "the last day to cover, as yyyy-MM-dd"},
    "output": {"help": "the folder in which to make the extract's folder"},
    "--end": {
        "type": date.fromisoformat,
        "help": "the last day to cover, for the queries that have one",
    },
    "--output": {
        "help": "write the whole result as Parquet to this new folder, instead of showing its first rows"
    },
    "--take-over": {
        "dest": "data",
        "help": "copy in the stored_* tables that this folder holds",
    },
    "--downloads": {
        "help": "read disclosures from the CSV files in this folder, and tickers from the logged calls"
    },
    "--every": {
        "help": "keep watching at this interval, such as '1 minute', instead of ending once caught up"
    },
    "--strict": {"action": "store_true", "help": "fail instead of quarantining rows"},
    "--no-prefix-rule": {
        "action": "store_true",
        "help": "do not merge spellings that only share their first letters",
    },
    "--new-days-only": {
        "action": "store_true",
        "help": "compute only the new days' statistics instead of all",
    },
    "--max-files": {
        "type": int,
        "help": "take at most this many files at a time, and the others afterwards",
    },
    **_MARKET_ARGUMENTS,
}


def _build_feeds(options: Namespace) -> Feeds:
    feeds = Feeds.in_folder(build_session(), options.data)
    return (
        DownloadedFeeds(feeds, options.downloads)
        if getattr(options, "downloads", None)
        else feeds
    )


def _build_market(options: Namespace) -> Market:
    overrides = {field.name: getattr(options, field.name) for field in fields(Market)}
    return Market(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _open_warehouse(options: Namespace) -> Warehouse:
    """Open an existing warehouse or exit, so a mistyped path is not treated as an empty warehouse."""
    warehouse = Warehouse(build_session(), options.warehouse)
    if not warehouse[POSITIONS].exists():
        raise SystemExit(
            f"there is no warehouse in {warehouse.root}; run setup or load first"
        )
    return warehouse


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _setup(options: Namespace) -> None:
    """Create a warehouse's missing tables."""
    warehouse = loads.init_warehouse(build_session(), options.warehouse)
    if options.data:
        loads.import_exported_tables(_build_feeds(options), warehouse)
    _summary(options)


def _load(options: Namespace) -> None:
    """Load the full history into an empty warehouse, or resume an interrupted load."""
    load_kwargs = {
        "market": _build_market(options),
        "strict": options.strict,
        "prefix_rule": not options.no_prefix_rule,
    }
    loads.initial_load(
        _build_feeds(options), options.warehouse, options.end, **load_kwargs
    )
    _summary(options)


def _update(options: Namespace) -> None:
    """Incrementally load the days after the warehouse's watermark."""
    load_kwargs = {
        "market": _build_market(options),
        "strict": options.strict,
        "all_statistics": not options.new_days_only,
    }
    loads.incremental_load(
        _build_feeds(options), _open_warehouse(options).root, options.end, **load_kwargs
    )
    _summary(options)


def _catch_up(options: Namespace) -> None:
    """Ingest new disclosures of any date, restating the days affected by late arrivals."""
    catch_up(
        _build_feeds(options),
        _open_warehouse(options).root,
        options.end,
        market=_build_market(options),
    )
    _summary(options)


def _merge_holders(options: Namespace) -> None:
    """Merge holders that the name reviews identify as the same firm."""
    merge_reviewed_holders(
        _open_warehouse(options).root, _build_feeds(options).read("name_reviews")
    )
    _summary(options)


def _revise(options: Namespace) -> None:
    """Retry unresolved ticker lookups and merge revised bars into the stored prices, up to the watermark."""
    feeds = _build_feeds(options)
    warehouse = _open_warehouse(options)
    market = _build_market(options)
    watermark = warehouse.mark()
    if watermark is None:
        raise SystemExit(f"{warehouse.root} is not loaded yet")
    with scratch_scope(warehouse.spark):
        print(
            "issuers changed:",
            merges.refresh_issuers(feeds, warehouse, watermark, market).count(),
        )
        print(
            "prices changed:",
            merges.merge_price_revisions(feeds, warehouse, watermark, market).count(),
        )
        merges.backfill_prices(feeds, warehouse, market)


def _watch(options: Namespace) -> None:
    """Keep all warehouse tables up to date as disclosures arrive."""
    feeds = _build_feeds(options)
    warehouse = _open_warehouse(options)
    pace = Pace(options.every, options.max_files)
    records.keep_current(
        options.inbox, feeds, warehouse, options.end, _build_market(options), pace
    ).awaitTermination()
    _summary(options)


def _compact(options: Namespace) -> None:
    """Compact each table and print the folders that are no longer needed."""
    warehouse = _open_warehouse(options)
    module_members = (
        value
        for module in (layouts, activity, downloads, prices, records)
        for value in vars(module).values()
    )
    for spec in dict.fromkeys(
        value for value in module_members if isinstance(value, TableSpec)
    ):
        warehouse[spec].compact()
        for folder in warehouse[spec].superseded():
            print(folder)


def _summary(options: Namespace) -> None:
    """Show each table's size, date range and control total."""
    _open_warehouse(options).summary().show()


def _sql(options: Namespace) -> None:
    """Run SQL on a warehouse."""
    _open_warehouse(options).register_views()
    _output_result(build_session().sql(options.statement), options)


def _extract(options: Namespace) -> None:
    """Export the raw disclosures between two dates as CSV."""
    print(
        extract_disclosures(
            _build_feeds(options).disclosures, *options.bounds, options.output
        ).folder
    )


def _query(options: Namespace) -> None:
    """Run a predefined query on a folder of feeds."""
    query = all_queries()[options.name]
    if options.end and "end" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} covers all days and takes no --end")
    spark = build_session()
    with scratch_scope(spark):
        _output_result(
            query(spark, options.data, **({"end": options.end} if options.end else {})),
            options,
        )


def _list(_options: Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


_COMMANDS: dict[str, tuple[Callable[[Namespace], None], Sequence[str]]] = {
    "setup": (_setup, ("warehouse", "--take-over")),
    "load": (
        _load,
        (
            "data",
            "warehouse",
            "end",
            "--downloads",
            "--strict",
            "--no-prefix-rule",
            *_MARKET_ARGUMENTS,
        ),
    ),
    "update": (
        _update,
        (
            "data",
            "warehouse",
            "end",
            "--downloads",
            "--strict",
            "--new-days-only",
            *_MARKET_ARGUMENTS,
        ),
    ),
    "catch-up": (
        _catch_up,
        ("data", "warehouse", "end", "--downloads", *_MARKET_ARGUMENTS),
    ),
    "watch": (
        _watch,
        (
            "data",
            "inbox",
            "warehouse",
            "end",
            "--every",
            "--max-files",
            *_MARKET_ARGUMENTS,
        ),
    ),
    "revise": (_revise, ("data", "warehouse", *_MARKET_ARGUMENTS)),
    "merge-holders": (_merge_holders, ("data", "warehouse")),
    "compact": (_compact, ("warehouse",)),
    "summary": (_summary, ("warehouse",)),
    "sql": (_sql, ("warehouse", "statement", "--output")),
    "extract": (_extract, ("data", "bounds", "output")),
    "query": (_query, ("name", "data", "--end", "--output")),
    "list": (_list, ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="shortbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in argument_names:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shortbook").setLevel(logging.INFO)
    try:
        options.run(options)
    except (
        ConstraintViolation,
        loads.AlreadyLoadedError,
        loads.UnfinishedLoadError,
    ) as error:
        raise SystemExit(str(error)) from None
