"""Command-line interface: ``python -m monthcast <command>``."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from monthcast.jobs.daily import catch_up, run_daily
from monthcast.jobs.publish import EstimateTables
from monthcast.jobs.training import TrainingData, saved_options, train_and_save
from monthcast.jobs.warehouse import Warehouse
from monthcast.models.python_model import PythonModel
from monthcast.models.scoring import CHANGE, LEVEL, Model
from monthcast.models.trained import Learner, TrainedModel
from monthcast.models.trees import TreeModel
from monthcast.operators.comparisons import SnapshotLookup
from monthcast.plans.estimates import estimate_levels
from monthcast.plans.extract import HISTORY_START, Run
from monthcast.plans.features import FeatureOptions
from monthcast.queries.listing import all_queries
from monthcast.schemas import PORTAL, TABLE_SCHEMAS
from monthcast.session import build_session
from monthcast.sinks.checks import TableCatalog
from monthcast.sources.database import Database
from monthcast.sources.dataset import Dataset
from monthcast.sources.exports import read_csv
from monthcast.sources.feeds import Feeds
from monthcast.storage import Location


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Exceptions propagate so that schedulers see a non-zero exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("monthcast").setLevel(logging.INFO)
    args.command(args)


def _run_daily_command(args: Namespace) -> None:
    dataset = Dataset(build_session(), args.data)
    model, options = _load_model(dataset.spark, args)
    run_daily(
        dataset.feeds(),
        model,
        _build_estimate_tables(dataset, args),
        _build_run(args),
        options,
    )


def _run_daily_sql_command(args: Namespace) -> None:
    spark = build_session()
    config = json.loads(args.warehouse.read_text())
    model, options = _load_model(spark, args)
    database = Database(spark, **config.pop("database"))
    Warehouse(database, **config).run_daily(model, _build_run(args), options)


def _run_catch_up_command(args: Namespace) -> None:
    dataset = Dataset(build_session(), args.data)
    model, options = _load_model(dataset.spark, args)
    journal = Location(dataset.spark, args.journal)
    catch_up(
        dataset.feeds(),
        model,
        _build_estimate_tables(dataset, args),
        journal,
        _build_run(args),
        args.last_date,
        options,
    )


def _run_from_csv_command(args: Namespace) -> None:
    spark = build_session()
    model, options = _load_model(spark, args)
    daily, monthly = (
        read_csv(spark, path, site_id=args.site_id)
        for path in (args.daily, args.monthly)
    )
    _write_or_show(
        estimate_levels(
            Feeds(daily=daily, monthly=monthly), model, args.scale, options
        ).combined,
        args,
    )


def _run_train_command(args: Namespace) -> None:
    dataset = Dataset(build_session(), args.data)
    label = LEVEL if args.level else CHANGE
    training_data = TrainingData.of(
        dataset.feeds(with_partial=not (args.level or args.two_input)),
        _build_feature_options(args),
    )
    location = Location(dataset.spark, args.output)
    learner = Learner(partitions=args.partitions)
    train_and_save(
        training_data, label, location, before_month=args.before_month, learner=learner
    )


def _run_query_command(args: Namespace) -> None:
    _write_or_show(all_queries()[args.name](build_session(), args.data), args)


def _list(_: Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _build_run(args: Namespace) -> Run:
    return Run(
        args.run_time or datetime.now(), args.lag_days, args.origin, args.history_start
    )


def _build_feature_options(args: Namespace) -> FeatureOptions:
    return FeatureOptions(
        origins=(args.origin,), lookup=args.lookup, keep_infinity=args.keep_infinity
    )


def _load_model(spark: SparkSession, args: Namespace) -> tuple[Model, FeatureOptions]:
    """Load the model and its feature options. A trained model uses its saved options, with the origin overridden."""
    if args.trained:
        location = Location(spark, args.trained)
        return TrainedModel.load(location), replace(
            saved_options(location), origins=(args.origin,)
        )
    if args.trees:
        path, name = args.trees
        return TreeModel.load(
            spark.read.schema(TABLE_SCHEMAS["model_nodes"]).parquet(path), name
        ), _build_feature_options(args)
    return PythonModel.load(Location(spark, args.pickled)), _build_feature_options(args)


def _build_estimate_tables(dataset: Dataset, args: Namespace) -> EstimateTables:
    return EstimateTables.in_folder(
        Location(dataset.spark, args.output),
        TableCatalog(dataset.table("table_catalog")),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="monthcast", description="Month-end audience estimates on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Namespace], None],
        summary: str,
        *arg_groups: Callable,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for add_arguments in arg_groups:
            add_arguments(subparser)
        return subparser

    run_arg_groups = (_add_run_args, _add_model_args, _add_feature_args)

    daily_parser = add_command(
        "daily",
        _run_daily_command,
        "do the daily run on Parquet tables",
        _add_data_args,
        *run_arg_groups,
    )
    daily_parser.add_argument(
        "--output", required=True, help="folder of the two estimate tables"
    )

    sql_parser = add_command(
        "daily-sql",
        _run_daily_sql_command,
        "do the daily run from database to database",
        *run_arg_groups,
    )
    sql_parser.add_argument(
        "--warehouse",
        type=Path,
        required=True,
        help="JSON file with the connection and table names",
    )

    catch_up_parser = add_command(
        "catch-up",
        _run_catch_up_command,
        "replay missed daily runs",
        _add_data_args,
        *run_arg_groups,
    )
    catch_up_parser.add_argument(
        "--output", required=True, help="folder of the two estimate tables"
    )
    catch_up_parser.add_argument(
        "--last-date",
        type=date.fromisoformat,
        required=True,
        help="date of the last run",
    )
    catch_up_parser.add_argument(
        "--journal",
        required=True,
        help="folder for progress and failed sites; reuse it to resume",
    )

    csv_parser = add_command(
        "from-csv",
        _run_from_csv_command,
        "estimate from CSV files",
        _add_model_args,
        _add_feature_args,
        _add_output_args,
    )
    csv_parser.add_argument(
        "--daily", required=True, help="CSV file or folder of daily figures"
    )
    csv_parser.add_argument(
        "--monthly", required=True, help="CSV file or folder of monthly figures"
    )
    csv_parser.add_argument(
        "--site-id", type=int, help="the site, if the files have no site_id column"
    )
    csv_parser.add_argument(
        "--scale",
        type=float,
        help="factor on the prediction; default: 1 if --trained, else 0.5",
    )

    train_parser = add_command(
        "train",
        _run_train_command,
        "train and save a model",
        _add_data_args,
        _add_feature_args,
    )
    train_parser.add_argument(
        "--before-month",
        type=int,
        required=True,
        metavar="YYYYMM",
        help="first month not learned",
    )
    train_parser.add_argument(
        "--level",
        action="store_true",
        help="a level model for from-csv instead of a change model",
    )
    train_parser.add_argument(
        "--two-input",
        action="store_true",
        help="leave out the month-to-date feed, as --level does",
    )
    train_parser.add_argument(
        "--partitions",
        type=int,
        help="by default at least one per 250,000 training rows",
    )
    train_parser.add_argument(
        "--output", required=True, help="new folder for the model"
    )

    query_parser = add_command(
        "query",
        _run_query_command,
        "run a ready-made query",
        _add_data_args,
        _add_output_args,
    )
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="as the list command shows it",
    )

    add_command("list", _list, "list the ready-made queries")
    return parser


def _add_data_args(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of the input tables")


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )


def _add_run_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="local time of the (first) run; default: now",
    )
    parser.add_argument(
        "--lag-days",
        type=int,
        default=0,
        help="days before yesterday on which the extracts end",
    )
    parser.add_argument(
        "--history-start",
        type=date.fromisoformat,
        default=HISTORY_START,
        help="first monthly date",
    )


def _add_model_args(parser: ArgumentParser) -> None:
    model_group = parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--trees", nargs=2, metavar=("TABLE", "NAME"), help="a model in a node table"
    )
    model_group.add_argument(
        "--trained", metavar="FOLDER", help="a model saved by the train command"
    )
    model_group.add_argument(
        "--pickled", metavar="FILE", help="a trusted pickle or joblib file"
    )


def _add_feature_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--origin", default=PORTAL, help="the origin to estimate, spelled exactly"
    )
    parser.add_argument(
        "--lookup",
        type=SnapshotLookup,
        choices=SnapshotLookup,
        default=SnapshotLookup.DAILY,
        help="where to find last month",
    )
    parser.add_argument(
        "--keep-infinity",
        action="store_true",
        help="divide by zero to infinity instead of null",
    )
