"""Run the billing lake's jobs and reports."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.periods import MonthRange
from tallylake.plans.daily import daily_refresh
from tallylake.plans.invoices import load_invoices, rebuild_latest_invoices
from tallylake.plans.maintenance import compact_raw_logs, purge_raw_logs
from tallylake.plans.migration import import_folder, import_loose_parquet
from tallylake.plans.monthly import close_months
from tallylake.queries.inputs import read_lookups
from tallylake.queries.registry import get_all_queries
from tallylake.session import build_session
from tallylake.sources.folder import read_history, read_optional_table, read_table
from tallylake.sources.lake import Lake
from tallylake.sources.landing_files import read_landing_files
from tallylake.streaming import current, ingest, versions
from tallylake.streaming.running import read_table_stream

_MAX_DISPLAY_ROWS = 50
# Stream name -> (job function, streaming source tables, reader for static lookups).
_STREAMS = {
    "land_pages": (ingest.stream_land_pages, ["api_pages"], None),
    "landing_to_raw": (ingest.stream_landing_to_raw, [], read_lookups),
    "landed_batches": (ingest.stream_landed_batches, [], read_lookups),
    "latest_state": (current.stream_latest_state, ["subscription_log"], None),
    "live_arr": (current.stream_live_arr, ["subscription_log"], read_history),
    "churn_watchlist": (current.stream_churn_watchlist, ["subscription_log"], None),
    "priced_history": (
        versions.stream_priced_history,
        ["subscription_log", "addon_log", "coupon_log"],
        None,
    ),
    "daily_changes": (versions.stream_daily_changes, ["subscription_log"], None),
}


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _get_month_range(args: argparse.Namespace) -> MonthRange:
    return MonthRange(args.month, args.through or args.month)


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    custom_fields: dict[str, dict[str, str]] = {}
    for name, data_type in args.field:
        table, _, column = name.partition(".")
        custom_fields.setdefault(table, {})[column] = data_type
    return Lake(spark, args.lake, args.database, custom_fields, args.shipping_and_dues)


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a lake from existing logs, landed lines and cursors, or from loosely typed raw tables."""
    if args.loose_parquet:
        import_loose_parquet(
            _build_lake(spark, args),
            args.loose_parquet,
            read_table(spark, args.data, "billing_sites"),
        )
    else:
        import_folder(_build_lake(spark, args), args.data)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """The daily run: land, normalise, load rates, and rebuild the latest tables."""
    pages_df = read_table(spark, args.data, "api_pages")
    fx_payloads_df = read_table(spark, args.data, "fx_payloads")
    lake = _build_lake(spark, args)
    lookups = read_lookups(spark, args.data)
    coupon_pages_df = read_optional_table(spark, args.data, "coupon_pages")
    daily_refresh(
        lake,
        pages_df,
        fx_payloads_df,
        lookups,
        dict(args.since),
        args.look_back,
        coupon_pages_df,
    )
    if args.invoices:
        load_invoices(lake, pages_df)
        rebuild_latest_invoices(lake)


def _run_close(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Close a month, or backfill a range, and show the KPIs in EUR cents."""
    lake = _build_lake(spark, args)
    manual_rates = {currency: float(rate) for currency, rate in args.rate} or None
    return close_months(
        lake, lake.history, _get_month_range(args), manual_rates, args.carry
    ).orderBy("month")


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite the raw logs without repeated downloads."""
    lake = _build_lake(spark, args)
    return compact_raw_logs(lake, lake.history)


def _run_purge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite the raw logs without the subscriptions and customers that were ever deleted."""
    lake = _build_lake(spark, args)
    return purge_raw_logs(lake, lake.history)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table of the lake current from files as they arrive."""
    job, source_tables, lookup_reader = _STREAMS[args.name]
    if (job is ingest.stream_landing_to_raw) != bool(args.landing):
        raise SystemExit(
            "--landing is needed by landing_to_raw, and by no other stream"
        )
    inputs = [read_table_stream(spark, args.data, table) for table in source_tables]
    if args.landing:
        inputs.append(read_landing_files(spark, args.landing, streaming=True))
    if lookup_reader:
        inputs.append(lookup_reader(spark, args.data))
    job(_build_lake(spark, args), *inputs, every=args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a ready-made query, and show its first rows or write all of them."""
    query = get_all_queries()[args.name]
    month_params = [
        name
        for name in inspect.signature(query).parameters
        if name in ("month", "months")
    ]
    if args.month and not month_params:
        raise SystemExit(f"{args.name} does not take a month")
    result_df = query(
        spark,
        args.data,
        **{name: _get_month_range(args) for name in month_params if args.month},
    )
    if args.out is None:
        return result_df
    result_df.write.parquet(args.out)
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallylake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_key_value_option(
        command: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
    ) -> None:
        command.add_argument(
            flag,
            type=setting,
            action="append",
            default=[],
            metavar=metavar,
            help=help_text,
        )

    def add_command(
        name: str, handler: Callable[..., DataFrame | None], uses_lake: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        add_key_value_option(command, "--conf", "KEY=VALUE", "a Spark setting")
        if uses_lake:
            command.add_argument("--lake", required=True, help="the lake's root folder")
            command.add_argument(
                "--database",
                default="billing",
                help="where tables are published for SQL",
            )
            command.add_argument(
                "--shipping-and-dues",
                action="store_true",
                help="keep these as two more raw tables",
            )
            add_key_value_option(
                command,
                "--field",
                "TABLE.COLUMN=TYPE",
                "a custom field, as in subscriptions.cf_channel=string",
            )
        return command

    import_cmd = add_command("import", _run_import)
    refresh_cmd = add_command("refresh", _run_refresh)
    close_cmd = add_command("close", _run_close)
    add_command("compact", _run_compact)
    add_command("purge", _run_purge)
    stream_cmd = add_command("stream", _run_stream)
    query_cmd = add_command("query", _query, uses_lake=False)

    for command in (import_cmd, refresh_cmd, stream_cmd):
        command.add_argument("--data", required=True, help="a folder of input tables")
    for command in (close_cmd, query_cmd):
        command.add_argument(
            "--month", type=month, required=command is close_cmd, metavar="YYYY-MM"
        )
        command.add_argument(
            "--through", type=month, metavar="YYYY-MM", help="the last month of a range"
        )
    import_cmd.add_argument(
        "--loose-parquet",
        metavar="FOLDER",
        help="raw tables as <table>/entity=<site>/*.parquet",
    )
    add_key_value_option(
        refresh_cmd,
        "--since",
        "ENDPOINT=START",
        "reload from an epoch, 'all' or 'yesterday' instead of the cursor",
    )
    refresh_cmd.add_argument(
        "--look-back",
        type=int,
        default=0,
        metavar="SECONDS",
        help="start this long before cursors",
    )
    refresh_cmd.add_argument(
        "--invoices",
        action="store_true",
        help="also keep raw and latest tables of invoices",
    )
    add_key_value_option(
        close_cmd,
        "--rate",
        "CODE=EUR",
        "a manual rate; any of these replace all stored rates",
    )
    close_cmd.add_argument(
        "--carry",
        action="append",
        default=[],
        metavar="COLUMN",
        help="keep invoice_notes, say, too",
    )
    stream_cmd.add_argument("name", choices=_STREAMS)
    stream_cmd.add_argument(
        "--landing",
        metavar="FOLDER",
        help="JSON Lines files as <endpoint>/entity=<site>/*",
    )
    stream_cmd.add_argument(
        "--every",
        help="keep running at this interval, as in '1 hour'; else stop when up to date",
    )
    query_cmd.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query_cmd.add_argument(
        "--data",
        required=True,
        help="a folder of input tables or, for reports, a lake's root",
    )
    query_cmd.add_argument(
        "--out", help="a new folder to write the result to, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    result_df = args.run(spark or build_session(dict(args.conf)), args)
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
