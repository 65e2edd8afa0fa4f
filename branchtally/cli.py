"""The command line: load the sources, then show or store pages, reports and any single query."""

import argparse
import json
import logging
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from branchtally import catalog
from branchtally.functions.labels import number_label
from branchtally.operators.columns import column_expr
from branchtally.plans.etl import read_exported_fact, run_etl
from branchtally.plans.fact import read_fact
from branchtally.reports import pages
from branchtally.reports.publish import publish_reports
from branchtally.reports.selection import Selection, filter_options
from branchtally.session import start_session
from branchtally.sources import SourceError
from branchtally.sources.database import Database
from branchtally.sources.deliveries import read_deliveries
from branchtally.sources.tables import replace_table
from branchtally.streaming.jobs import load_files
from branchtally.streaming.sinks import Sink


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On missing or malformed input, exit with an error message instead of a traceback."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name:28} {catalog.get_query_description(name)}"
                for name in catalog.QUERIES
            )
        )
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.run(SparkSession.getActiveSession() or start_session(), arguments)
    except SourceError as error:
        raise SystemExit(f"branchtally: {error}") from error


def _run_etl_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    properties = (
        json.loads(arguments.jdbc_properties.read_text())
        if arguments.jdbc_properties
        else {}
    )
    database = Database(arguments.jdbc_url, properties) if arguments.jdbc_url else None
    run_etl(
        spark,
        arguments.sources,
        arguments.warehouse,
        database,
        mend=arguments.mend_text,
    )


def _run_page_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    fact_df = _load_fact(spark, arguments)
    if arguments.name == "forecast":
        page = pages.forecast_page(fact_df)
    else:
        selection = Selection(
            arguments.years,
            arguments.regions,
            arguments.segments,
            arguments.product_types,
        )
        page = pages.FILTERED_PAGES[arguments.name](fact_df, selection)
    _output_tables(
        page.tables() if arguments.output else page.displayed_tables(), arguments
    )


def _run_options_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_tables(
        {
            "filter_options": filter_options(_load_fact(spark, arguments)).orderBy(
                "dimension", "position"
            )
        },
        arguments,
    )


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    publish_reports(_load_fact(spark, arguments), arguments.reports).show(
        truncate=False
    )


def _run_query_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    output_dir_param = catalog.get_output_dir_param(arguments.name)
    if arguments.store and not output_dir_param:
        raise SystemExit(
            f"branchtally: {arguments.name} keeps no tables of its own; use --output for its result."
        )
    query_kwargs = {output_dir_param: arguments.store} if output_dir_param else {}
    _output_tables(
        {
            arguments.name: catalog.QUERIES[arguments.name](
                spark, arguments.data, **query_kwargs
            )
        },
        arguments,
    )


def _run_watch_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    deliveries_df = read_deliveries(spark, arguments.inbox, streaming=True)
    sales_df = load_files(
        deliveries_df, Sink(arguments.store, arguments.interval)
    ).finish()
    print(f"{sales_df.count()} sales are stored.")


def _load_fact(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return (read_exported_fact if arguments.from_csv else read_fact)(
        spark, arguments.warehouse
    )


def _output_tables(
    tables: Mapping[str, DataFrame], arguments: argparse.Namespace
) -> None:
    for name, df in tables.items():
        if arguments.output:
            replace_table(df, arguments.output, name)
        else:
            print(name)
            _format_for_display(df).show(arguments.rows, truncate=40)


def _format_for_display(df: DataFrame) -> DataFrame:
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {name: column_expr(name, number_label) for name in double_columns}
    )


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("warehouse", help="the folder that the etl command wrote")
    input_parser.add_argument(
        "--from-csv",
        action="store_true",
        help="read the fact table's CSV export instead of Parquet",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="store each table as Parquet in this folder instead of printing it",
    )
    output_parser.add_argument(
        "--rows", type=int, default=60, help="how many rows of each table to print"
    )

    parser = argparse.ArgumentParser(prog="branchtally", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    etl = commands.add_parser(
        "etl", help="build the warehouse from the four CSV sources"
    )
    etl.add_argument(
        "sources",
        help="the folder with ventas.csv, clientes.csv, ciudades.csv and sucursales.csv",
    )
    etl.add_argument(
        "warehouse", help="the folder for the Parquet tables and CSV exports"
    )
    etl.add_argument("--jdbc-url", help="also replace the tables in this database")
    etl.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file of JDBC options, such as user and password",
    )
    etl.add_argument(
        "--mend-text",
        action="store_true",
        help="also mend half-garbled text, entities and ligatures",
    )
    etl.set_defaults(run=_run_etl_command)

    page = commands.add_parser(
        "page",
        parents=[input_parser, output_parser],
        help="the tables of one dashboard page",
    )
    page.add_argument("name", choices=[*pages.FILTERED_PAGES, "forecast"])
    page.add_argument("--years", nargs="*", type=int)
    for name in ("--regions", "--segments", "--product-types"):
        page.add_argument(name, nargs="*")
    page.set_defaults(run=_run_page_command)

    options = commands.add_parser(
        "options",
        parents=[input_parser, output_parser],
        help="the values that pages can select",
    )
    options.set_defaults(run=_run_options_command)

    publish = commands.add_parser(
        "publish", parents=[input_parser], help="refresh the twelve standard reports"
    )
    publish.add_argument("reports", help="the folder for the reports")
    publish.set_defaults(run=_publish)

    query = commands.add_parser(
        "query", parents=[output_parser], help="run one query on Parquet sources"
    )
    query.add_argument(
        "data", help="the folder with raw_sales.parquet and the other source tables"
    )
    query.add_argument(
        "name", choices=catalog.QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--store",
        help="where the query keeps its tables or stream state; for a page, the warehouse",
    )
    query.set_defaults(run=_run_query_command)

    watch = commands.add_parser(
        "watch", help="load the sales files of a drop folder, storing each sale once"
    )
    watch.add_argument("inbox", help="the folder that the CSV files are delivered to")
    watch.add_argument(
        "store",
        help="the folder for the sales, the refused records and the job's state",
    )
    watch.add_argument(
        "--interval", help="keep running and look this often, for example '1 minute'"
    )
    watch.set_defaults(run=_run_watch_command)

    commands.add_parser("list", help="name and describe every query")
    return parser
