"""Command-line interface. Run with ``python -m orbitsift COMMAND ...`` or ``spark-submit``."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import orbitsift
from orbitsift import plans
from orbitsift.jobs import catalog, feed, studies
from orbitsift.ml import classifiers, clustering, datasets
from orbitsift.operators.feed import DAYS_AHEAD
from orbitsift.schemas import CATALOG_LINES
from orbitsift.session import build_session
from orbitsift.sources.catalog_files import read_catalog, read_download
from orbitsift.sources.feed_files import read_feed
from orbitsift.sources.folder_table import FolderTable
from orbitsift.sources.stores import Database, IfExists, open_store
from orbitsift.sources.tables import read_raw_table
from orbitsift.sources.topics import open_topic
from orbitsift.streaming import consumers, downloads, producer
from orbitsift.streaming.migration import Migration, migrate_legacy
from orbitsift.streaming.monitor import Clock, Monitor
from orbitsift.streaming.sinks import await_with_progress, to_console

Handler = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | Migration]

_ESTIMATORS = {
    "bayes": classifiers.naive_bayes,
    "logistic": classifiers.logistic_regression,
    "svc": classifiers.linear_svc,
    "tree": classifiers.decision_tree,
}

_STREAM_CONSUMERS = {
    "large": consumers.forward_large,
    "approaches": consumers.announce_approaches,
    "quarantine": consumers.quarantine_messages,
    "bodies": consumers.track_bodies,
    "quantiles": consumers.track_quantiles,
    "bursts": consumers.track_bursts,
}

_QUERIES = plans.get_all_queries()

_ARGUMENTS: dict[str, dict] = {
    "catalog": {
        "help": "headed CSV files, a Parquet table, or a table written by load or refresh"
    },
    "download": {"help": "headed CSV files, or a Parquet table of their lines"},
    "downloads": {
        "nargs": "+",
        "help": "sets of headed CSV files, in the order of loading",
    },
    "legacy_topic": {"help": "a topic of comma-separated messages"},
    "lines": {"help": "a Parquet folder of CSV lines, such as land writes"},
    "responses": {
        "help": "files with one feed response each, or a Parquet table of responses"
    },
    "topic": {"help": "kafka://host:port/name, or a folder that stands in for a topic"},
    "target": {"help": "the folder to write to"},
    "store": {"help": "a jdbc: address or a folder"},
    "database": {
        "help": "a jdbc: address; credentials come from spark.orbitsift.jdbc.* settings"
    },
    "table": {"help": "the name of the table"},
    "folder": {"help": "a table that one of the other commands wrote"},
    "checkpoint": {"help": "the folder in which the producer records its progress"},
    "what": {"choices": _STREAM_CONSUMERS},
    "name": {"choices": _QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "data_dir": {"help": "the folder that holds the five Parquet tables"},
    "--replace": {"action": "store_true", "help": "replace tables that exist"},
    "--if-exists": {"choices": get_args(IfExists), "default": "fail"},
    "--view": {"default": "bodies", "help": "the name to register the catalog under"},
    "--max-iter": {
        "type": int,
        "default": 5,
        "help": "the greatest number of iterations to try",
    },
    "--learner": {"choices": _ESTIMATORS, "default": "bayes"},
    "--formula": {
        "default": datasets.VISIBILITY_FORMULA,
        "help": "default: '%(default)s'",
    },
    "--formulas": {"nargs": "+", "help": "default: leave out each measurement in turn"},
    "--features": {"nargs": "+", "default": datasets.CLUSTERING_FEATURES},
    "--folds": {"type": int, "default": 4},
    "--k": {"type": int, "nargs": "+", "default": clustering.CLUSTER_COUNTS},
    "--silhouettes": {
        "action": "store_true",
        "help": "score clusters by silhouette, not by cost",
    },
    "--days": {
        "type": int,
        "default": DAYS_AHEAD,
        "help": "how many days after a fetch to keep",
    },
    "--every": {
        "help": "keep running at this interval, such as '30 seconds'; default: catch up"
    },
    "--console": {
        "action": "store_true",
        "help": "print rows; target only holds the checkpoint",
    },
    "--clock": {"choices": get_args(Clock), "default": Monitor.clock},
    "--min-metres": {"type": float, "default": Monitor.min_metres},
    "--window": {"default": Monitor.window, "help": "the length of a window"},
    "--slide": {"help": "the step between overlapping windows"},
    "--lateness": {"help": "wait this long for late messages, and forget older state"},
    "--delimited": {
        "action": "store_true",
        "help": "payloads are comma-separated, not JSON",
    },
}

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _get_stream_options(args: Namespace) -> dict[str, str | None]:
    return {"every": args.every, "lateness": args.lateness}


@_register_command("load", "download", "target")
def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV downloads into a typed table, quarantining invalid lines."""
    return catalog.load_catalog(read_download(spark, args.download), args.target)


@_register_command("refresh", "catalog", "download", "target")
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert later downloads into a copy of the stored catalog."""
    stored_df = read_catalog(spark, args.catalog, newest_only=True)
    return catalog.refresh_catalog(
        stored_df, read_download(spark, args.download), args.target
    )


@_register_command("history", "catalog", "download", "target")
def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the catalog's version history with new downloads."""
    stored_df = read_catalog(spark, args.catalog, newest_only=True)
    return catalog.extend_history(
        stored_df, read_download(spark, args.download), args.target
    )


@_register_command("combine", "downloads", "target", "--replace")
def _combine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load downloads with different headers, merge their schemas, then publish and profile them."""
    files = [read_download(spark, source) for source in args.downloads]
    return catalog.publish_downloads(files, args.target, args.replace)


@_register_command("report", "catalog", "store", "--replace")
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the seven report tables and the near-Earth percentages."""
    store = open_store(spark, args.store)
    return catalog.publish_reports(
        read_catalog(spark, args.catalog), store, args.replace
    )


@_register_command("preview", "store", "table")
def _preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first rows of a table that was published to a database or a folder."""
    return catalog.preview_table(open_store(spark, args.store), args.table, args.rows)


@_register_command("explore", "catalog", "store", "--view", "--replace")
def _explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile and preview a catalog, and summarise each orbit class."""
    catalog_df = read_catalog(spark, args.catalog)
    store = open_store(spark, args.store)
    return catalog.explore_catalog(catalog_df, store, args.view, args.replace).classes


@_register_command("export", "catalog", "database", "table", "--if-exists")
def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the catalog to a database table."""
    catalog_df = read_catalog(spark, args.catalog)
    database = Database.from_session(spark, args.database)
    return catalog.export_catalog(catalog_df, database, args.table, args.if_exists)


@_register_command("sweep", "catalog", "--max-iter", "--formula")
def _sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate logistic regression at each iteration count."""
    return studies.run_logistic_sweep(
        read_catalog(spark, args.catalog), args.max_iter, args.formula
    )


@_register_command("compare", "catalog", "--formula")
def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare three classifiers by holdout and four-fold accuracy."""
    return studies.run_model_comparison(read_catalog(spark, args.catalog), args.formula)


@_register_command("ablate", "catalog", "--formulas")
def _ablate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a feature ablation, refitting the three classifiers for each formula."""
    formulas = (
        {formula: formula for formula in args.formulas}
        if args.formulas
        else datasets.ABLATIONS
    )
    return studies.run_feature_ablation(read_catalog(spark, args.catalog), formulas)


@_register_command("cross-validate", "catalog", "--learner", "--formula", "--folds")
def _cross_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cross-validate one classifier."""
    catalog_df = read_catalog(spark, args.catalog)
    estimator = _ESTIMATORS[args.learner]()
    return studies.run_cross_validation(catalog_df, estimator, args.formula, args.folds)


@_register_command("cluster", "catalog", "--k", "--features", "--silhouettes")
def _cluster(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the k-means centres of diameter and eccentricity, or of other features."""
    study = studies.silhouette_study if args.silhouettes else studies.cluster_study
    return study(
        read_catalog(spark, args.catalog), args.k, f"~ {' + '.join(args.features)}"
    )


@_register_command("records", "responses", "target")
def _records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flatten feed responses into a typed table."""
    return feed.store_records(read_feed(spark, args.responses), args.target)


@_register_command("audit-feed", "responses", "target")
def _audit_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate feed responses and quarantine the unusable ones."""
    return feed.audit_feed(read_feed(spark, args.responses), args.target)


@_register_command("publish", "responses", "topic", "checkpoint", "--days", "--every")
def _publish(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish one message per object listed for the coming days in landed responses."""
    responses_df = read_feed(spark, args.responses, streaming=True)
    topic = open_topic(spark, args.topic)
    return producer.publish_feed(
        responses_df, topic, args.checkpoint, args.days, args.every
    ).query


@_register_command("forecasts", "responses", "target", "--every")
def _forecasts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of the latest forecast for each approach."""
    responses_df = read_feed(spark, args.responses, streaming=True)
    return producer.track_forecasts(responses_df, args.target, args.every).query


@_register_command("consume", "topic", "target", "--lateness", "--console", "--every")
def _consume(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Write every raw message to a table or the console."""
    messages_df = open_topic(spark, args.topic).subscribe()
    if args.console:
        raw_df = consumers.get_raw_messages(messages_df, args.lateness)
        return to_console(raw_df, args.target, every=args.every)
    return consumers.archive_messages(
        messages_df, args.target, **_get_stream_options(args)
    ).query


@_register_command(
    "monitor",
    *(
        "topic",
        "target",
        "--min-metres",
        "--window",
        "--slide",
        "--clock",
        "--lateness",
    ),
    *("--delimited", "--console", "--every"),
)
def _monitor(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Report the mean diameter of large objects per time window."""
    monitor = Monitor(
        args.clock,
        args.min_metres,
        args.window,
        args.slide,
        args.lateness,
        args.delimited,
    )
    messages_df = open_topic(spark, args.topic).subscribe()
    if args.console:
        return to_console(
            monitor.means(messages_df), args.target, monitor.output_mode, args.every
        )
    return monitor.start(messages_df, args.target, args.every).query


@_register_command("track", "what", "topic", "target", "--lateness", "--every")
def _track(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain one of the tables derived from the topic."""
    messages_df = open_topic(spark, args.topic).subscribe()
    return _STREAM_CONSUMERS[args.what](
        messages_df, args.target, **_get_stream_options(args)
    ).query


@_register_command("alerts", "topic", "catalog", "target", "--lateness", "--every")
def _alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Raise an alert for each message flagged as hazardous by the feed or the catalog."""
    topic = open_topic(spark, args.topic)
    catalog_df = read_catalog(spark, args.catalog)
    return consumers.raise_alerts(
        topic, catalog_df, args.target, **_get_stream_options(args)
    ).query


@_register_command("migrate", "legacy_topic", "topic", "target")
def _migrate(spark: SparkSession, args: Namespace) -> Migration:
    """Republish comma-separated messages as JSON, and quarantine those with too few fields."""
    messages_df = open_topic(spark, args.legacy_topic).subscribe()
    return migrate_legacy(messages_df, open_topic(spark, args.topic), args.target)


@_register_command("land", "download", "lines")
def _land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add CSV downloads to the folder of lines that class-summary and score follow."""
    return catalog.land_lines(read_download(spark, args.download), args.lines)


@_register_command("class-summary", "catalog", "lines", "target", "--every")
def _class_summary(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the per-class summary current as downloads land."""
    lines_df = read_raw_table(spark, args.lines, CATALOG_LINES, streaming=True)
    stored_df = read_catalog(spark, args.catalog)
    return downloads.track_class_summary(
        stored_df, lines_df, args.target, args.every
    ).query


@_register_command("score", "catalog", "lines", "target", "--every")
def _score(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Fit the visibility tree once, and score downloaded lines as they land."""
    model = studies.load_or_fit_visibility_tree(
        read_catalog(spark, args.catalog), f"{args.target}/model"
    )
    lines_df = read_raw_table(spark, args.lines, CATALOG_LINES, streaming=True)
    return downloads.score_downloads(
        model, lines_df, f"{args.target}/scores", args.every
    ).query


@_register_command("query", "name", "data_dir")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a data folder."""
    return _QUERIES[args.name](spark, args.data_dir)


@_register_command("show", "folder")
def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a table written by another command."""
    table = FolderTable(spark, args.folder)
    return table.read() if table.exists() else spark.read.parquet(args.folder)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    common.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="orbitsift", description=orbitsift.__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        summary = handler.__doc__
        command = commands.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        command.set_defaults(handler=handler)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command to completion."""
    result = args.handler(spark, args)
    if isinstance(result, StreamingQuery):
        await_with_progress(result)
    elif isinstance(result, Migration):
        for stream in result:
            await_with_progress(stream.query)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orbitsift").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        run(spark, args)
    finally:
        spark.stop()
