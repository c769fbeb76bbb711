"""Product recommendations from purchase history, as Spark jobs."""

import argparse
import inspect
from collections.abc import Sequence
from itertools import product

from pyspark.sql import SparkSession

from basketrank.columns import TARGETS
from basketrank.jobs.full_run import RunSettings, run_from_files
from basketrank.jobs.grid import Variant
from basketrank.jobs.incremental import IncrementalCosine, refresh_scaled
from basketrank.models import MODEL_NAMES
from basketrank.models.base import DEFAULT_TOP_K
from basketrank.queries import all_queries
from basketrank.session import local_session
from basketrank.sources.outputs import OutputWriter

_VARIANTS = {
    "/".join(names): Variant(*names) for names in product(MODEL_NAMES, TARGETS)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketrank", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="use a session tuned for one machine"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="name and describe the queries").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser(
        "run", help="the whole run, from CSV files to the exports"
    )
    run_parser.add_argument(
        "--purchases", required=True, help="CSV files with CustomerID and StockCode"
    )
    run_parser.add_argument(
        "--customers", required=True, help="CSV files with CustomerID"
    )
    run_parser.add_argument(
        "--output", required=True, help="folder for the tables and exports"
    )
    run_parser.add_argument(
        "-k", type=int, default=DEFAULT_TOP_K, help="products per customer"
    )
    run_parser.add_argument(
        "--lists-from", choices=_VARIANTS, help="model for the two list exports"
    )
    run_parser.add_argument(
        "--final",
        choices=_VARIANTS,
        default="/".join(RunSettings.final),
        help="model to refit",
    )
    run_parser.add_argument(
        "--seed", type=int, default=RunSettings.seed, help="seed of the holdout"
    )
    run_parser.add_argument(
        "--test-size", type=float, default=RunSettings.test_size, help="its share"
    )
    run_parser.set_defaults(command=_run_pipeline)

    deliver_parser = subparsers.add_parser(
        "deliver", help="add purchases to stored counts and models"
    )
    deliver_parser.add_argument(
        "--purchases", required=True, help="Parquet with customer_id and products"
    )
    deliver_parser.add_argument(
        "--state", required=True, help="folder of the stored tables"
    )
    deliver_parser.add_argument(
        "--label", required=True, help="the delivery's name; a repeat is ignored"
    )
    deliver_parser.set_defaults(command=_apply_batch)

    query_parser = subparsers.add_parser(
        "query", help="one query over a folder of shop tables"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with purchases.parquet and the rest"
    )
    query_parser.add_argument(
        "--output", help="folder for the result; without it, first rows are shown"
    )
    query_parser.set_defaults(command=_run_query)
    return parser


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name:<32}{inspect.getdoc(query).splitlines()[0]}")


def _run_pipeline(arguments: argparse.Namespace) -> None:
    paths = arguments.purchases, arguments.customers, arguments.output
    settings = RunSettings(
        seed=arguments.seed,
        test_size=arguments.test_size,
        k=arguments.k,
        final=_VARIANTS[arguments.final],
        lists_from=_VARIANTS.get(arguments.lists_from),
    )
    run_from_files(_get_spark_session(arguments), *paths, settings)


def _apply_batch(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session(arguments)
    batch_df = spark.read.parquet(arguments.purchases)
    refresh_scaled(batch_df, arguments.state, arguments.label)
    IncrementalCosine(spark, arguments.state).apply(batch_df, arguments.label)


def _run_query(arguments: argparse.Namespace) -> None:
    query = all_queries()[arguments.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    options = {"output_dir": arguments.output} if accepts_output_dir else {}
    result_df = query(_get_spark_session(arguments), arguments.data, **options)
    if arguments.output:
        OutputWriter(arguments.output).table(arguments.name, result_df)
    else:
        result_df.show(truncate=False)


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    if arguments.local:
        return local_session()
    return SparkSession.builder.appName("basketrank").getOrCreate()
