"""Command-line interface for running jobs from a shell or on a cluster via ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.ingest import Feed, inspect_feed, merge_feeds
from riskloom.jobs.maintenance import RETENTION_DAYS, TARGET_FILE_BYTES, maintain_table
from riskloom.jobs.predictions import append_predictions
from riskloom.jobs.publish import publish_feed
from riskloom.jobs.recovery import recover_rejects
from riskloom.jobs.train import (
    import_mllib_model,
    train_and_promote_if_better,
    train_model,
)
from riskloom.model.boosting import Boosting
from riskloom.model.fraud_model import FraudModel
from riskloom.model.registry import ModelRegistry
from riskloom.model.training import Inputs, joined_inputs
from riskloom.plans import (
    evaluation,
    ingestion,
    messaging,
    monitoring,
    predictions,
    preparation,
    profiling,
    streams,
    training,
)
from riskloom.schema import KEY, LABEL, MERGED_SCHEMA, SchemaDict, export_spellings
from riskloom.session import get_or_create_session
from riskloom.sources.catalogs import CatalogTable, DatabaseTable, ExistingTable
from riskloom.sources.manifests import MAX_COLUMNS, resolve_type
from riskloom.sources.sinks import AppendTable, FileTable, FolderTable
from riskloom.sources.topics import FolderTopic, KafkaTopic, Topic
from riskloom.streaming.job import StreamJob
from riskloom.streaming.landing import build_landing_stream
from riskloom.streaming.scoring import build_scoring_stream

_QUERY_MODULES = (
    ingestion,
    profiling,
    preparation,
    training,
    evaluation,
    messaging,
    predictions,
    monitoring,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_topic(args: argparse.Namespace) -> Topic:
    start_kwargs = {"start": args.start} if args.start else {}
    if args.kafka:
        return KafkaTopic(
            args.kafka, args.topic, options=dict(args.kafka_option), **start_kwargs
        )
    return FolderTopic(args.topic, **start_kwargs)


def _get_file_table(
    spark: SparkSession, name: str, args: argparse.Namespace
) -> FileTable:
    return CatalogTable(spark, name) if args.catalog else FolderTable(spark, name)


def _get_field_name_mapping(args: argparse.Namespace) -> dict[str, str]:
    presets = export_spellings(MERGED_SCHEMA) if args.export_spellings else {}
    return presets | dict(args.spelling) | ({KEY: args.key} if args.key else {})


def _get_predictions_table(
    spark: SparkSession, args: argparse.Namespace
) -> AppendTable:
    if args.existing:
        return ExistingTable(
            spark, args.predictions, args.existing, _get_field_name_mapping(args)
        )
    if args.database:
        return DatabaseTable(
            spark, args.predictions, args.database, dict(args.table_property)
        )
    return _get_file_table(spark, args.predictions, args)


def _resolve_column_types(args: argparse.Namespace) -> SchemaDict:
    return {name: resolve_type(type_name) for name, type_name in args.type}


def _build_inputs(args: argparse.Namespace) -> Inputs:
    return Inputs(
        args.key, args.label, _resolve_column_types(args), args.multiline, args.rejects
    )


def _load_model(spark: SparkSession, args: argparse.Namespace) -> FraudModel:
    return FraudModel.load(
        spark,
        ModelRegistry(spark, args.model).in_service() if args.registry else args.model,
    )


def _run_stream(job: StreamJob, args: argparse.Namespace) -> None:
    if args.once:
        job.drain()
    else:
        job.start(args.interval).awaitTermination()


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the inferred types, null counts and sparse columns of a CSV feed."""
    inspect_feed(spark, args.feed, args.multiline).orderBy("column_no").show(
        MAX_COLUMNS, truncate=False
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join the identity and transaction CSV feeds into one CSV dataset."""
    paths = args.identities, args.transactions, args.output
    merge_feeds(spark, *paths, args.join_column, args.rejects, bool(args.multiline))


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on CSV or Parquet inputs and save it to a directory."""
    boosting = Boosting(
        trees=args.trees, max_depth=args.max_depth, partitions=args.partitions
    )
    training_run = train_model(
        spark,
        args.transactions,
        args.identities,
        args.model,
        boosting,
        _build_inputs(args),
    )
    print(json.dumps(training_run.report, indent=2))


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import an MLlib tree ensemble as a complete model, using its original training data."""
    import_mllib_model(
        spark,
        args.trees,
        args.transactions,
        args.identities,
        args.model,
        _build_inputs(args),
    )


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Promote a saved model to production, for an initial deployment or a rollback."""
    FraudModel.load(spark, args.model)
    ModelRegistry(spark, args.registry).put_in_service(args.model, "promoted by hand")


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model and promote it if it outperforms the production model."""
    registry = ModelRegistry(spark, args.registry)
    sources = args.transactions, args.identities
    comparison = train_and_promote_if_better(
        spark, *sources, registry, args.model, inputs=_build_inputs(args)
    )
    print(json.dumps(comparison._asdict(), indent=2))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Idempotently publish each row of CSV files or a Parquet table as a typed JSON message."""
    model = FraudModel.load(spark, args.model) if args.model else None
    key, types = (model.key, model.message_layout) if model else (args.key, {})
    feed = Feed(args.files, key, types | _resolve_column_types(args), args.multiline)
    publish_feed(
        spark,
        feed,
        _build_topic(args),
        args.state or f"{args.files.rstrip('/')}_published",
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score CSV or Parquet inputs with a saved model and append the predictions."""
    model = _load_model(spark, args)
    source_names = (
        {name: name for name in model.input_layout}
        | model.spellings
        | _get_field_name_mapping(args)
    )
    types = {
        source_names[name]: data_type for name, data_type in model.input_layout.items()
    }
    inputs = Inputs(
        source_names[KEY], types=types, multiline=args.multiline, rejects=args.rejects
    )
    joined = joined_inputs(spark, args.transactions, args.identities, inputs)
    canonical_names = {source_name: name for name, source_name in source_names.items()}
    scored = model.score_with_features(
        joined.toDF(*[canonical_names.get(name, name) for name in joined.columns]), KEY
    )
    append_predictions(scored, model, _get_predictions_table(spark, args), args.load_id)


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score messages from a topic with a saved model and append the predictions until stopped."""
    model = _load_model(spark, args)
    rejects = FolderTable(spark, args.rejects)
    destinations = _get_predictions_table(spark, args), rejects, args.checkpoint
    job = build_scoring_stream(
        spark,
        _build_topic(args),
        model,
        *destinations,
        spellings=_get_field_name_mapping(args),
        preview=args.preview,
    )
    _run_stream(job, args)


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score rejected messages whose key name or type can be repaired, and mark all rejects as resolved."""
    rejects = FolderTable(spark, args.rejects)
    resolved = FolderTable(spark, args.settled)
    recover_rejects(
        rejects, _load_model(spark, args), _get_predictions_table(spark, args), resolved
    )


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in a prediction table's closed date partitions and archive expired partitions."""
    tables = [
        _get_file_table(spark, name, args) for name in (args.predictions, args.archive)
    ]
    for report in maintain_table(*tables, args.retention_days, args.target_file_bytes):
        print(
            f"{report.score_date}: {report.state}, {report.files_before} files before and {report.files_after} after"
        )


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive raw messages from a topic until stopped."""
    _run_stream(
        build_landing_stream(spark, _build_topic(args), args.output, args.checkpoint),
        args,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data directory."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Fraud scoring for card payments on Apache Spark."
    )
    parser.set_defaults(start=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for argument in positional_args:
            sub.add_argument(argument)
        return sub

    inspection = add_command("inspect", _inspect, "feed")
    merge = add_command("merge", _merge, "identities", "transactions", "output")
    train = add_command("train", _train, "transactions", "identities", "model")
    adopt = add_command("adopt", _adopt, "trees", "transactions", "identities", "model")
    add_command("promote", _promote, "model", "registry")
    retrain = add_command(
        "retrain", _retrain, "transactions", "identities", "model", "registry"
    )
    publish = add_command("publish", _publish, "files", "topic")
    score = add_command(
        "score", _score, "model", "transactions", "identities", "predictions"
    )
    serve = add_command(
        "serve", _serve, "model", "topic", "predictions", "rejects", "checkpoint"
    )
    recover = add_command(
        "recover", _recover, "model", "rejects", "predictions", "settled"
    )
    maintain = add_command("maintain", _maintain, "predictions", "archive")
    land = add_command("land", _land, "topic", "output", "checkpoint")
    query = add_command("query", _query)

    key_value_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    merge.add_argument("--join-column", default=KEY)
    merge.add_argument(
        "--rejects", help="where damaged lines go; by default beside the output"
    )
    train.add_argument("--trees", type=int, default=Boosting.trees)
    train.add_argument("--max-depth", type=int, default=Boosting.max_depth)
    train.add_argument(
        "--partitions",
        type=int,
        help="tasks that share the training rows; saved with the model",
    )
    for sub in (inspection, merge, train, adopt, retrain, publish, score):
        sub.add_argument(
            "--multiline",
            action="store_true",
            default=None,
            help="CSV fields may span lines",
        )
    for sub in (train, adopt, retrain, publish):
        sub.add_argument("--key", default=KEY, help="the key column, in any case")
        sub.add_argument(
            "--type",
            **key_value_kwargs,
            help="a CSV column's type, where it is not to be inferred",
        )
    for sub in (train, adopt, retrain):
        sub.add_argument("--label", default=LABEL, help="the label column, in any case")
    for sub in (train, adopt, retrain, score):
        sub.add_argument("--rejects", help="where damaged CSV lines go")
    publish.add_argument(
        "--model", help="take key, names and types from this saved model"
    )
    publish.add_argument(
        "--state",
        help="where damaged lines and receipts go; by default beside the files",
    )
    for sub in (publish, serve, land):
        sub.add_argument(
            "--kafka",
            metavar="SERVERS",
            help="the topic is on these brokers, not a folder",
        )
        sub.add_argument("--kafka-option", **key_value_kwargs)
    for sub in (serve, land):
        sub.add_argument(
            "--start", help="'earliest' or 'latest'; applies to the first run only"
        )
        sub.add_argument(
            "--interval",
            default="0 seconds",
            help="the least time between micro-batches",
        )
        sub.add_argument(
            "--once", action="store_true", help="handle what has arrived, then stop"
        )
    for sub in (score, serve, recover, maintain):
        sub.add_argument(
            "--catalog",
            action="store_true",
            help="predictions names a catalog table, not a folder",
        )
    for sub in (score, serve, recover):
        sub.add_argument(
            "--registry",
            action="store_true",
            help="model names a registry; use its model in service",
        )
        sub.add_argument(
            "--database",
            metavar="PROVIDER",
            help="predictions names a table of this catalog plug-in",
        )
        sub.add_argument("--table-property", **key_value_kwargs)
        sub.add_argument(
            "--existing",
            metavar="JOURNAL",
            help="append to a table as it is; loads are noted here",
        )
        sub.add_argument(
            "--key", help="the key's name in the input and in an existing table"
        )
        sub.add_argument(
            "--spelling", **key_value_kwargs, help="a feature's name there"
        )
        sub.add_argument(
            "--export-spellings",
            action="store_true",
            help="names there are like TransactionAmt and V1",
        )
    score.add_argument(
        "--load-id", help="a name for this load, under which it can be repeated safely"
    )
    maintain.add_argument("--retention-days", type=int, default=RETENTION_DAYS)
    maintain.add_argument("--target-file-bytes", type=int, default=TARGET_FILE_BYTES)
    serve.add_argument(
        "--preview", type=int, default=0, help="predictions to print per micro-batch"
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    query.add_argument("--rows", type=int, default=20, help="rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    args.run(get_or_create_session(), args)
