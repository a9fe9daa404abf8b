"""Stage, load, stream and query retail warehouse data. Each job prints its metrics as JSON."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from trastienda.errors import InputError, WarehouseError
from trastienda.plans.loading.create import create_tables
from trastienda.plans.loading.customers import upsert_customers
from trastienda.plans.loading.deliveries import (
    receive_deliveries,
    record_delivery_dates,
)
from trastienda.plans.loading.geography import add_geography
from trastienda.plans.loading.ledger import post_movements
from trastienda.plans.loading.monthly import append_sales_by_month
from trastienda.plans.loading.order_book import close_orders, place_orders
from trastienda.plans.loading.products import upsert_products
from trastienda.plans.loading.purchase_cycle import take_in_export
from trastienda.plans.loading.purchases import append_purchases
from trastienda.plans.loading.refresh import refresh
from trastienda.plans.loading.sales import append_clean_deliveries, append_sales
from trastienda.plans.loading.variants import upsert_variants
from trastienda.plans.reporting import Report
from trastienda.plans.staging.customers import stage_customers
from trastienda.plans.staging.ingest import ingest
from trastienda.plans.staging.products import stage_products
from trastienda.plans.staging.purchases import stage_purchases
from trastienda.plans.staging.sales import stage_sales
from trastienda.plans.staging.variants import stage_variants
from trastienda.plans.upkeep.columns import add_keyed_column, append_rows
from trastienda.plans.upkeep.compaction import compact, compact_facts
from trastienda.plans.upkeep.deletion import delete_documents
from trastienda.plans.upkeep.duplicates import merge_entries
from trastienda.plans.upkeep.master_data import remove_master_rows
from trastienda.plans.upkeep.sales import delete_duplicate_sales
from trastienda.plans.upkeep.tables import (
    import_table,
    read_table_input,
    replace_lookup_table,
)
from trastienda.queries import QUERIES
from trastienda.schemas.model import Field
from trastienda.schemas.raw import (
    SELECTED_DOCUMENTS,
    SELECTED_ROWS,
    DELIVERY_DATES,
    RAW_INPUTS,
)
from trastienda.schemas.stored import LOOKUP_TABLES, STORED_TABLES, WAREHOUSE_TABLES
from trastienda.session import build_session
from trastienda.sources.csv_files import write_csv
from trastienda.sources.jdbc import Database, append_jdbc
from trastienda.sources.outputs import write_table
from trastienda.sources.raw_inputs import read_raw_strict
from trastienda.sources.staging import Staging
from trastienda.sources.warehouse import Warehouse
from trastienda.streaming.customers import start_customer_upsert
from trastienda.streaming.ledger import start_low_stock_alerts, start_posting_match
from trastienda.streaming.purchases import start_resend_filter
from trastienda.streaming.runner import get_committed_row_count
from trastienda.streaming.sales import start_hourly_revenue, start_sales_ingest
from trastienda.streaming.tables import STREAM_TABLES

_ALL_TABLES = STORED_TABLES | STREAM_TABLES
_RAW_INPUTS = {table.name: table for table in RAW_INPUTS}
_TRANSFORMS = {
    "sales": stage_sales,
    "purchases": stage_purchases,
    "customers": stage_customers,
}
_TRANSFORMS_WITH_LOOKUPS = {"products": stage_products, "variants": stage_variants}
_LOADS = {
    "customers": upsert_customers,
    "products": upsert_products,
    "variants": upsert_variants,
    "purchases": append_purchases,
    "sales": append_sales,
}
# CLI name -> (stream name in the warehouse metadata, start function).
_STREAMS = {
    "sales": ("sales_ingest", start_sales_ingest),
    "hourly-revenue": ("hourly_revenue", start_hourly_revenue),
    "customers": ("customer_upsert", start_customer_upsert),
    "purchases": ("resend_filter", start_resend_filter),
    "low-stock": ("low_stock_alerts", start_low_stock_alerts),
}
_PATH_ARG_HELP = {
    "input": "a CSV, .xlsx or Parquet file, or a folder of them",
    "raw": "the folder that holds the five raw inputs by name",
    "staging": "the folder for this delivery's staged and rejected rows",
    "warehouse": "the warehouse's folder",
    "inbox": "the folder in which Parquet files arrive",
    "data": "a warehouse or snapshot folder, with any raw inputs in it by name",
}


def _open_staging(spark: SparkSession, args: Namespace) -> Staging:
    return Staging(spark, args.staging)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if not args.warehouse:
        raise InputError("this job needs --warehouse")
    return Warehouse.existing(spark, args.warehouse)


def _create(spark: SparkSession, args: Namespace) -> Report:
    """Create the warehouse tables, either empty or from a snapshot."""
    tables = STORED_TABLES if args.order_book else WAREHOUSE_TABLES
    warehouse = Warehouse(spark, args.warehouse)
    return create_tables(warehouse, args.snapshot, tables.values(), args.order_book)


def _set_list(spark: SparkSession, args: Namespace) -> Report:
    """Validate a file and use it to overwrite a lookup table, such as branches or colours."""
    return replace_lookup_table(
        args.input, WAREHOUSE_TABLES[args.table], _warehouse(spark, args)
    )


def _ingest(spark: SparkSession, args: Namespace) -> Report:
    """Ingest Excel or CSV files into a single typed table."""
    return {
        "rows": ingest(
            args.input, _RAW_INPUTS[args.table], _open_staging(spark, args)
        ).count()
    }


def _stage(spark: SparkSession, args: Namespace) -> Report:
    """Clean a raw input and write it to the staging directory."""
    staging = _open_staging(spark, args)
    if args.what in _TRANSFORMS:
        return _TRANSFORMS[args.what](args.input, staging)
    return _TRANSFORMS_WITH_LOOKUPS[args.what](
        args.input, staging, _warehouse(spark, args)
    )


def _load(spark: SparkSession, args: Namespace) -> Report:
    """Load staged rows into the warehouse."""
    staging = _open_staging(spark, args)
    warehouse = _warehouse(spark, args)
    if args.by and (args.what != "sales" or args.strict):
        raise InputError("--by applies only to sales, and not together with --strict")
    if args.by == "month":
        return append_sales_by_month(staging, warehouse)
    if args.by == "delivery":
        return append_clean_deliveries(staging, warehouse).report
    return _LOADS[args.what](staging, warehouse, args.strict).report


def _load_geography(spark: SparkSession, args: Namespace) -> Report:
    """Load provinces and localities from saved API responses."""
    return add_geography(
        args.input, _open_staging(spark, args), _warehouse(spark, args)
    )


def _refresh(spark: SparkSession, args: Namespace) -> Report:
    """Stage and load all raw inputs, resuming any interrupted run."""
    return refresh(
        args.raw, _open_staging(spark, args), _warehouse(spark, args), args.strict
    )


def _post(spark: SparkSession, args: Namespace) -> Report:
    """Post newly loaded lines to the stock ledger."""
    return post_movements(
        _open_staging(spark, args), _warehouse(spark, args), args.branch
    ).report


def _place_orders(spark: SparkSession, args: Namespace) -> Report:
    """Create one order per supplier for low-stock items, based on a purchase export."""
    staging = _open_staging(spark, args)
    warehouse = _warehouse(spark, args)
    return place_orders(args.input, staging, warehouse, args.date).report


def _close_orders(spark: SparkSession, args: Namespace) -> Report:
    """Receive or cancel the pending orders listed in a purchase export and post the receipts."""
    return close_orders(
        args.input, _open_staging(spark, args), _warehouse(spark, args)
    ).report


def _purchase_cycle(spark: SparkSession, args: Namespace) -> Report:
    """Load new orders from a purchase export, close existing ones and post the receipts."""
    staging = _open_staging(spark, args)
    warehouse = _warehouse(spark, args)
    return take_in_export(args.input, staging, warehouse, receiving_branch=args.branch)


def _set_delivery_dates(spark: SparkSession, args: Namespace) -> Report:
    """Record delivery dates from a file with line_id and fecha_entrega columns."""
    dates_df = read_raw_strict(spark, args.input, DELIVERY_DATES)
    return record_delivery_dates(
        dates_df, _open_staging(spark, args), _warehouse(spark, args)
    )


def _receive(spark: SparkSession, args: Namespace) -> Report:
    """Post pending order lines delivered by the cutoff date and close completed orders."""
    return receive_deliveries(
        args.cut_off, _open_staging(spark, args), _warehouse(spark, args)
    )


def _add_column(spark: SparkSession, args: Namespace) -> Report:
    """Add a nullable column with a foreign key constraint to a table."""
    field = Field(
        args.column, DataType.fromDDL(args.type), parent=args.parent, key_name=args.key
    )
    return add_keyed_column(
        _warehouse(spark, args), WAREHOUSE_TABLES[args.table], field
    )


def _append(spark: SparkSession, args: Namespace) -> Report:
    """Append rows from a file, including their IDs, enforcing the table's current constraints."""
    table = WAREHOUSE_TABLES[args.table]
    warehouse = _warehouse(spark, args)
    df = read_table_input(table, args.input, warehouse).whole(table.name)
    return append_rows({table: df}, _open_staging(spark, args), warehouse, args.strict)


def _delete_master(spark: SparkSession, args: Namespace) -> Report:
    """Delete unreferenced customers, products and lookup rows listed by table_name and row_key."""
    keys_df = read_raw_strict(spark, args.input, SELECTED_ROWS)
    warehouse = _warehouse(spark, args)
    return remove_master_rows(
        keys_df, _open_staging(spark, args), warehouse, args.strict
    ).report


def _merge_duplicates(spark: SparkSession, args: Namespace) -> Report:
    """Deduplicate lookup rows and remap the foreign keys that reference them."""
    return merge_entries(_warehouse(spark, args)).report


def _delete_reloaded(spark: SparkSession, args: Namespace) -> Report:
    """Delete duplicate sales created by repeated loads."""
    return delete_duplicate_sales(_warehouse(spark, args))


def _delete(spark: SparkSession, args: Namespace) -> Report:
    """Delete sales and orders listed in a file by kind and document_id, including their lines."""
    keys_df = read_raw_strict(spark, args.input, SELECTED_DOCUMENTS)
    return delete_documents(keys_df, _warehouse(spark, args))


def _compact(spark: SparkSession, args: Namespace) -> Report:
    """Compact small files in the given table, or in all fact tables by default."""
    warehouse = _warehouse(spark, args)
    return (
        compact(warehouse, _ALL_TABLES[args.table])
        if args.table
        else compact_facts(warehouse)
    )


def _to_database(spark: SparkSession, args: Namespace) -> Report:
    """Append a table's new rows to the database at TRASTIENDA_DB_URL."""
    df = _warehouse(spark, args).read(WAREHOUSE_TABLES[args.table])
    return {"appended": append_jdbc(df, Database.from_environment(), args.table)}


def _from_database(spark: SparkSession, args: Namespace) -> Report:
    """Overwrite a table with the table of the same name in the database at TRASTIENDA_DB_URL."""
    table = WAREHOUSE_TABLES[args.table]
    return import_table(Database.from_environment(), table, _warehouse(spark, args))


def _stream(spark: SparkSession, args: Namespace) -> Report:
    """Incrementally update tables from files arriving in an inbox directory."""
    return _run_stream(spark, args, *_STREAMS[args.what], args.inbox)


def _match_postings(spark: SparkSession, args: Namespace) -> Report:
    """Match incoming sale headers to incoming ledger postings."""
    inboxes = args.inbox, args.ledger_inbox
    return _run_stream(spark, args, "posting_match", start_posting_match, *inboxes)


def _run_stream(
    spark: SparkSession,
    args: Namespace,
    stream_name: str,
    start_stream: Callable,
    *inboxes: str,
) -> Report:
    warehouse = _warehouse(spark, args)
    count_before = get_committed_row_count(warehouse, stream_name)
    start_stream(*inboxes, warehouse, args.every).awaitTermination()
    return {"rows": get_committed_row_count(warehouse, stream_name) - count_before}


def _query(spark: SparkSession, args: Namespace) -> Report:
    """Run a report, data quality check or dry-run load without modifying the data directory."""
    query = QUERIES[args.name]
    options = dict(_parse_option(query, option) for option in args.set)
    return _output_result(query(spark, args.data, **options), args)


def _table(spark: SparkSession, args: Namespace) -> Report:
    """Show or export any warehouse table, including those written by streaming jobs."""
    return _output_result(_warehouse(spark, args).read(_ALL_TABLES[args.table]), args)


def _output_result(df: DataFrame, args: Namespace) -> Report:
    if args.csv:
        return {"rows": write_csv(df, args.csv)}
    if args.parquet:
        return {"rows": write_table(df, args.parquet).count()}
    df.show(truncate=False)
    return {}


def _parse_option(query: Callable, option: str) -> tuple[str, Any]:
    """Parse a `name=value` query option, inferring its type from the parameter's default."""
    name, _, value = option.partition("=")
    defaults = {
        param.name: param.default
        for param in inspect.signature(query).parameters.values()
    }
    if name not in list(defaults)[2:]:
        raise InputError(
            f"{query.__name__} has the options {list(defaults)[2:]}, not {name}"
        )
    if isinstance(defaults[name], date):
        return name, type(defaults[name]).fromisoformat(value)
    is_json = isinstance(defaults[name], (int, float, tuple, Mapping))
    return name, json.loads(value) if is_json else value


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="trastienda", description=__doc__)
    parser.add_argument(
        "--master", help="Spark's master, such as local[8], outside spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    strict_opts = {
        "action": "store_true",
        "help": "write nothing if a row breaks a constraint",
    }
    trigger_opts = {
        "help": "an interval such as '1 minute'; without it, take what is there and stop"
    }

    create = add_command("create", _create, "warehouse")
    create.add_argument("--snapshot", help="a folder of Parquet tables to move in")
    create.add_argument(
        "--order-book", action="store_true", help="move its purchase orders in too"
    )

    set_list = add_command("set-list", _set_list, "input", "warehouse")
    set_list.add_argument("table", choices=[table.name for table in LOOKUP_TABLES])

    add_command("ingest", _ingest, "input", "staging").add_argument(
        "table", choices=_RAW_INPUTS
    )

    stage = add_command("stage", _stage, "input", "staging")
    stage.add_argument("what", choices=[*_TRANSFORMS, *_TRANSFORMS_WITH_LOOKUPS])
    stage.add_argument(
        "--warehouse", help="for products and variants: where to look names up"
    )

    load = add_command("load", _load, "staging", "warehouse")
    load.add_argument("what", choices=_LOADS)
    load.add_argument("--strict", **strict_opts)
    load.add_argument(
        "--by", choices=["month", "delivery"], help="load sales in these units"
    )

    add_command("load-geography", _load_geography, "input", "staging", "warehouse")
    add_command("refresh", _refresh, "raw", "staging", "warehouse").add_argument(
        "--strict", **strict_opts
    )

    branch_opts = {
        "type": int,
        "help": "the id of the branch that receives purchases which name none",
    }
    date_opts = {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "yyyy-MM-dd",
    }
    add_command("post", _post, "staging", "warehouse").add_argument(
        "--branch", **branch_opts
    )

    place = add_command("place-orders", _place_orders, "input", "staging", "warehouse")
    place.add_argument("--date", **date_opts)
    add_command("close-orders", _close_orders, "input", "staging", "warehouse")
    cycle = add_command(
        "purchase-cycle", _purchase_cycle, "input", "staging", "warehouse"
    )
    cycle.add_argument("--branch", **branch_opts)
    add_command(
        "set-delivery-dates", _set_delivery_dates, "input", "staging", "warehouse"
    )
    add_command("receive", _receive, "staging", "warehouse").add_argument(
        "--cut-off", **date_opts
    )

    add_column = add_command("add-column", _add_column, "warehouse")
    add_column.add_argument("table", choices=WAREHOUSE_TABLES)
    add_column.add_argument("column")
    add_column.add_argument(
        "--type", choices=["bigint", "int", "smallint"], default="bigint"
    )
    add_column.add_argument("--key", required=True, help="the foreign key's name")
    add_column.add_argument(
        "--parent", required=True, help="the table whose ids the column holds"
    )
    append = add_command("append", _append, "input", "staging", "warehouse")
    append.add_argument("table", choices=WAREHOUSE_TABLES)
    append.add_argument("--strict", **strict_opts)

    delete_master = add_command(
        "delete-master", _delete_master, "input", "staging", "warehouse"
    )
    delete_master.add_argument("--strict", action="store_true", help="all rows or none")
    add_command("merge-duplicates", _merge_duplicates, "warehouse")
    add_command("delete-reloaded", _delete_reloaded, "warehouse")
    add_command("delete", _delete, "input", "warehouse")
    add_command("compact", _compact, "warehouse").add_argument(
        "table", nargs="?", choices=_ALL_TABLES
    )
    for name, handler in {
        "to-database": _to_database,
        "from-database": _from_database,
    }.items():
        add_command(name, handler, "warehouse").add_argument(
            "table", choices=WAREHOUSE_TABLES
        )

    stream = add_command("stream", _stream, "inbox", "warehouse")
    stream.add_argument("what", choices=_STREAMS)
    stream.add_argument("--every", **trigger_opts)

    match = add_command("match-postings", _match_postings, "inbox", "warehouse")
    match.add_argument(
        "--ledger-inbox", required=True, help="where ledger postings arrive"
    )
    match.add_argument("--every", **trigger_opts)

    query = add_command("query", _query, "data")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the queries command"
    )
    query.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")

    table = add_command("table", _table, "warehouse")
    table.add_argument("table", choices=_ALL_TABLES)
    for command_parser in (query, table):
        output_group = command_parser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--csv", help="write the result to this folder as CSV"
        )
        output_group.add_argument(
            "--parquet", help="write the result to this new folder as Parquet"
        )

    subparsers.add_parser("queries", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name}: {_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("trastienda").setLevel(logging.INFO)
    try:
        metrics = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except WarehouseError as error:
        print(f"trastienda: {error}", file=sys.stderr)
        return 1
    if metrics:
        print(json.dumps(metrics, ensure_ascii=False))
    return 0
