"""The command line: one command per job, each working on the lake below ``--root``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.operators.cleaning import normalise_names
from holdfast.plans import (
    experiments,
    intake,
    medallion,
    publishing,
    reports,
    splitting,
)
from holdfast.queries import all_queries
from holdfast.schemas import SchemaError
from holdfast.session import default_options, get_spark_session
from holdfast.settings import Settings
from holdfast.sources.csv import read_export_lines, read_source_csv
from holdfast.sources.zones import DATABASE_OPTION, ROOT_OPTION, Lake
from holdfast.streaming import jobs
from holdfast.streaming.feeds import Feed
from holdfast.streaming.latest_features import (
    keep_latest_features,
    read_latest_features,
)

Command = Callable[[Lake, argparse.Namespace], None]

EXPERIMENTS = {
    "compare": experiments.compare,
    "depth": experiments.choose_depth,
    "importance": experiments.rank_inputs,
    "errors": experiments.analyse_errors,
    "leakage": experiments.measure_leakage,
}
STREAMING_JOBS = {
    "silver": jobs.keep_silver,
    "kpis": jobs.keep_kpis,
    "daily_churn": jobs.keep_daily_churn,
    "latest_features": keep_latest_features,
    "current_predictions": jobs.keep_predictions,
    "model_monitor": jobs.keep_model_monitor,
}


def _show_tables(tables: Mapping[str, DataFrame]) -> None:
    for title, rows in tables.items():
        print(title)
        rows.show(25, truncate=40)


def _read_source(lake: Lake, arguments: argparse.Namespace) -> DataFrame:
    if arguments.format == "csv":
        return read_source_csv(
            lake.spark, arguments.source, line_breaks=arguments.line_breaks
        )
    return lake.spark.read.parquet(arguments.source)


def _init(lake: Lake, _: argparse.Namespace) -> None:
    """Create the zone folders that are missing, and list the zones."""
    lake.create_zones()
    for name, zone in lake.zones.items():
        print(f"{name}: {zone.current() if zone.exists() else f'{zone.path} (empty)'}")


def _ingest(lake: Lake, arguments: argparse.Namespace) -> None:
    """Load a source into Bronze, amplified."""
    medallion.ingest(lake, _read_source(lake, arguments), arguments.factor)


def _silver(lake: Lake, arguments: argparse.Namespace) -> None:
    """Clean Bronze, or the accepted rows of a delivery, into Silver."""
    if arguments.accepted:
        raw = intake.read_accepted_rows(lake[arguments.accepted])
    else:
        raw = medallion.read_bronze(lake, line_breaks=arguments.line_breaks)
    medallion.build_silver(
        lake,
        raw,
        require_all_columns=arguments.all_columns,
        strict_label=arguments.strict_label,
    )


def _gold(lake: Lake, _: argparse.Namespace) -> None:
    """Build the features and KPIs from Silver."""
    _show_tables({"kpis": medallion.build_gold(lake)[-1].rows})


def _rebuild(lake: Lake, arguments: argparse.Namespace) -> None:
    """Run ingest, silver and gold in turn."""
    _show_tables(
        {
            "kpis": medallion.rebuild(
                lake, _read_source(lake, arguments), arguments.factor
            )[-1].rows
        }
    )


def _exports(lake: Lake, arguments: argparse.Namespace) -> None:
    """Read a folder of CSV exports whose headers differ, quarantining malformed lines."""
    delivery = intake.load_exports(
        lake, read_export_lines(lake.spark, arguments.folder)
    )
    _show_tables({"malformed lines": delivery.quarantined})


def _validate(lake: Lake, arguments: argparse.Namespace) -> None:
    """Sort the Bronze rows into accepted and quarantined ones."""
    raw = normalise_names(medallion.read_bronze(lake))
    delivery = intake.validate_and_quarantine(
        lake, raw, lake.spark.read.parquet(arguments.allowed_values)
    )
    _show_tables(
        {
            "failures": delivery.quarantined.groupBy("failed_columns")
            .count()
            .orderBy("count", ascending=False)
        }
    )


def _merge(lake: Lake, arguments: argparse.Namespace) -> None:
    """Merge a batch of changed records into Silver."""
    merged = intake.merge_into_silver(lake, lake.spark.read.parquet(arguments.changes))
    _show_tables({"merge": merged.groupBy("merge_action").count()})


def _audit(lake: Lake, _: argparse.Namespace) -> None:
    """Report what cleaning drops, loses and fills in when it reads Bronze."""
    _show_tables(reports.audit_bronze(lake))


def _explore(lake: Lake, _: argparse.Namespace) -> None:
    """Report the integrity, distributions and associations of Silver."""
    _show_tables(reports.explore(lake))


def _split(lake: Lake, _: argparse.Namespace) -> None:
    """Write the Gold features as a train and a test side that share no subscriber."""
    _show_tables(
        {"split": splitting.publish_split(lake, lake["features"].read()).summary}
    )


def _experiment(lake: Lake, arguments: argparse.Namespace) -> None:
    """Run a model experiment on the Gold features."""
    _show_tables(
        {arguments.name: EXPERIMENTS[arguments.name](lake, lake["features"].read())}
    )


def _odds(lake: Lake, _: argparse.Namespace) -> None:
    """Estimate the odds ratios of the main risk factors from Silver."""
    _show_tables(
        {"odds ratios": experiments.estimate_odds_ratios(lake, lake["silver"].read())}
    )


def _train(lake: Lake, _: argparse.Namespace) -> None:
    """Tune the forest on the Gold features, and publish it with its test predictions."""
    release = publishing.release_model(lake)
    _show_tables(
        {
            "split": release.split_summary,
            "cross-validation": release.cross_validation,
            "test": release.quality,
        }
    )


def _score(lake: Lake, arguments: argparse.Namespace) -> None:
    """Score subscribers with the published model."""
    _show_tables(
        {
            "predictions": publishing.score_subscribers(
                lake, lake.spark.read.parquet(arguments.subscribers)
            )
        }
    )


def _evaluate(lake: Lake, arguments: argparse.Namespace) -> None:
    """Report the quality of models from their scores and the outcomes."""
    _show_tables(
        reports.evaluate_scores(lake, lake.spark.read.parquet(arguments.scores))
    )


def _stream(lake: Lake, arguments: argparse.Namespace) -> None:
    """Keep a zone current from the files that arrive in a folder."""
    feed = Feed(
        arguments.folder,
        arguments.format,
        arguments.files_per_batch,
        arguments.interval,
        arguments.line_breaks,
    )
    STREAMING_JOBS[arguments.zone](lake, feed)


def _query(lake: Lake, arguments: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables, and keep its result as a report."""
    with default_options(
        lake.spark, {ROOT_OPTION: lake.root, DATABASE_OPTION: arguments.database}
    ):
        result = all_queries()[arguments.name](lake.spark, arguments.data_dir)
    _show_tables({arguments.name: lake.report(arguments.name).replace(result)})


def _inspect(lake: Lake, arguments: argparse.Namespace) -> None:
    """Print the columns and first rows of a zone or report."""
    readers = {"bronze": medallion.read_bronze, "latest_features": read_latest_features}
    zone = lake.zones.get(arguments.name) or lake.report(arguments.name)
    rows = readers[arguments.name](lake) if arguments.name in readers else zone.read()
    reports.inspect_table(rows, arguments.rows).orderBy("row_no").show(
        arguments.rows, truncate=40
    )


def _superseded(lake: Lake, _: argparse.Namespace) -> None:
    """List the folders of replaced versions, which are safe to delete."""
    for folder in lake.superseded():
        print(folder)


def build_parser(settings: Settings) -> argparse.ArgumentParser:
    """The parser for all commands, with defaults from ``settings``."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Subscriber-churn analytics on Spark."
    )
    parser.add_argument(
        "--root",
        default=settings.root,
        required=not settings.root,
        help="the lake's root folder",
    )
    parser.add_argument(
        "--database",
        default=settings.database,
        help="the catalog database (%(default)s)",
    )
    parser.add_argument(
        "--hive", action="store_true", help="register tables in the Hive metastore"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    command(_init)
    loaders = [command(_rebuild), command(_ingest)]
    for loader in loaders:
        loader.add_argument(
            "source", help="a file or folder that all executors can read"
        )
        loader.add_argument("--format", choices=("csv", "parquet"), default="csv")
        loader.add_argument(
            "--factor",
            type=int,
            default=settings.factor,
            help="replicas per row (%(default)s)",
        )
    silver = command(_silver)
    silver.add_argument(
        "--accepted",
        choices=("exports", "validated"),
        help="read this zone instead of Bronze",
    )
    silver.add_argument(
        "--all-columns",
        action="store_true",
        help="fail unless all subscriber columns are there",
    )
    silver.add_argument(
        "--strict-label",
        action="store_true",
        help="read unknown labels as null, not as staying",
    )
    command(_gold)
    command(_exports).add_argument("folder")
    command(_validate).add_argument(
        "allowed_values", help="Parquet rows of column_name and allowed_value"
    )
    command(_merge).add_argument("changes", help="Parquet rows of the change feed")
    command(_audit)
    command(_explore)
    command(_split)
    command(_experiment).add_argument("name", choices=EXPERIMENTS)
    command(_odds)
    command(_train)
    command(_score).add_argument("subscribers", help="Parquet rows shaped like Silver")
    command(_evaluate).add_argument(
        "scores", help="Parquet rows of scores and outcomes"
    )
    stream = command(_stream)
    stream.add_argument("zone", choices=STREAMING_JOBS)
    stream.add_argument("folder")
    stream.add_argument("--format", choices=("csv", "parquet"), default=Feed.format)
    stream.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    stream.add_argument(
        "--interval", help="keep watching at this interval, such as '1 minute'"
    )
    for reader in (*loaders, silver, stream):
        reader.add_argument(
            "--line-breaks",
            action="store_true",
            help="allow them in CSV values; one task per file",
        )
    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir", help="the folder of input tables")
    inspect = command(_inspect)
    inspect.add_argument("name")
    inspect.add_argument("--rows", type=int, default=5)
    command(_superseded)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    settings = Settings.from_environment()
    arguments = build_parser(settings).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = get_spark_session(settings=settings, hive=arguments.hive)
    try:
        arguments.run(Lake(spark, arguments.root, arguments.database), arguments)
    except (SchemaError, FileNotFoundError) as problem:
        print(f"holdfast: {problem}", file=sys.stderr)
        return 1
    return 0
