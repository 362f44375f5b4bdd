"""Queries that run the streaming jobs to completion over archived input and return their output."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from riskloom.functions.sql import quote
from riskloom.jobs.delivery import score_delivery
from riskloom.jobs.publish import publish_payments
from riskloom.jobs.recovery import recover_rejects
from riskloom.jobs.train import fit_and_save
from riskloom.model.fraud_model import FraudModel
from riskloom.model.training import modelling_rows
from riskloom.operators.messages import describe_messages, nullify_non_finite
from riskloom.operators.skew import balanced_lookup
from riskloom.plans.dataset import Dataset
from riskloom.runtime import checkpoint_dataframe, make_unique_path, run_concurrently
from riskloom.schema import KEY, categorical_features
from riskloom.sources.catalogs import CatalogTable, DatabaseTable, create_namespace
from riskloom.sources.replay import Replay, replay_by_day, replay_by_offset
from riskloom.sources.sinks import FolderTable
from riskloom.sources.tables import WIDE_FORMAT
from riskloom.sources.topics import FolderTopic
from riskloom.streaming.alerts import build_hourly_alert_stream, get_hourly_alerts_table
from riskloom.streaming.landing import build_landing_stream, build_quarantine_stream
from riskloom.streaming.pairing import build_join_stream, read_parquet_stream
from riskloom.streaming.preprocessing import build_encoding_stream
from riskloom.streaming.scoring import (
    get_current_prediction_table,
    build_scoring_stream,
    build_upsert_stream,
)

RESTART_TIME = "2024-04-01 00:00:00"

_MICRO_BATCHES = 3
_P_FRAUD = "probability[1] AS p_fraud"
_VALUE_BYTES = "octet_length(msg_value) AS value_bytes"


@dataclass(frozen=True)
class _Run:
    """Output and checkpoint locations for a single streaming run."""

    spark: SparkSession
    folder: str

    @classmethod
    def new(cls, spark: SparkSession) -> "_Run":
        return cls(spark, make_unique_path(spark, "stream"))

    @property
    def output(self) -> str:
        return f"{self.folder}/output"

    @property
    def progress(self) -> str:
        return f"{self.folder}/progress"

    @property
    def table(self) -> FolderTable:
        return FolderTable(self.spark, self.output)

    @property
    def rejects(self) -> FolderTable:
        return FolderTable(self.spark, f"{self.folder}/rejects")

    def score(
        self, replay: Replay, model: FraudModel, tags: Mapping[str, str | int]
    ) -> None:
        """Start or resume the scoring stream, process all available messages, and stop."""
        topic = FolderTopic(replay.inbox)
        destinations = (self.table, self.rejects, self.progress)
        build_scoring_stream(self.spark, topic, model, *destinations, tags=tags).drain()


def _generate_table_name() -> str:
    return f"riskloom_{uuid.uuid4().hex}.predictions"


def _split_replay_at_restart(messages_df: DataFrame, restart_time: str) -> Replay:
    return Replay(
        messages_df,
        when(col("msg_time") < lit(restart_time).cast("timestamp_ntz"), 1).otherwise(2),
    )


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's raw messages unchanged and return each message's metadata and payload hash."""
    run = _Run.new(spark)
    build_landing_stream(
        spark, Dataset(spark, data_dir).topic(), run.output, run.progress
    ).drain()
    summary_exprs = (
        "hex(msg_key) AS key_hex",
        _VALUE_BYTES,
        "md5(msg_value) AS value_md5",
    )
    return (
        FolderTopic(run.output)
        .read(spark)
        .selectExpr("msg_partition", "msg_offset", "msg_time", *summary_exprs)
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that cannot be scored to a reject table and return each with its rejection reason."""
    run = _Run.new(spark)
    build_quarantine_stream(
        spark, Dataset(spark, data_dir).topic(), run.rejects, run.progress
    ).drain()
    return run.rejects.read().selectExpr(
        "msg_partition", "msg_offset", "reason", _VALUE_BYTES
    )


def recover_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages, score those with a repairable key, and return each recovery outcome."""
    data = Dataset(spark, data_dir)
    run = _Run.new(spark)
    build_quarantine_stream(spark, data.topic(), run.rejects, run.progress).drain()
    outcomes_table = FolderTable(spark, f"{run.folder}/settled")
    join_keys = ["msg_partition", "msg_offset"]
    recover_rejects(run.rejects, data.model(), run.table, outcomes_table)
    scores_df = run.table.read().selectExpr(*join_keys, "prediction", _P_FRAUD)
    outcomes_df = outcomes_table.read().selectExpr(
        *join_keys, "reason", "recovered", f"repaired_key AS {KEY}"
    )
    return outcomes_df.join(scores_df, join_keys, "left")


def preprocess_microbatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the message stream as feature vectors using the saved model's imputation values and vocabulary."""
    data = Dataset(spark, data_dir)
    run = _Run.new(spark)
    build_encoding_stream(
        spark, data.topic(), data.encoder(), run.table, run.rejects, run.progress
    ).drain()
    return run.table.read().drop("msg_time")


def preprocess_microbatch_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categorical features by frequency rank, refitting the vocabulary on each daily micro-batch."""
    data = Dataset(spark, data_dir)
    run = _Run.new(spark)
    replay = replay_by_day(data.messages())
    encoder = data.encoder()
    daily_topic = FolderTopic(replay.inbox, bytes_per_core=None)
    job = build_encoding_stream(
        spark, daily_topic, encoder, run.table, run.rejects, run.progress, refit=True
    )
    job.follow(replay.arrivals())
    code_sum = (
        f"{' + '.join(map(quote, categorical_features(encoder.layout)))} AS code_sum"
    )
    output_columns = KEY, "productcd", "id_31", "deviceinfo"
    return run.table.read().selectExpr(
        "msg_partition",
        "msg_offset",
        "date(msg_time) AS batch_date",
        *output_columns,
        code_sum,
    )


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream with the saved model, writing predictions and encoded features to a catalog table."""
    data = Dataset(spark, data_dir)
    run = _Run.new(spark)
    table = CatalogTable(spark, _generate_table_name(), run.output)
    build_scoring_stream(
        spark, data.topic(), data.model(), table, run.rejects, run.progress
    ).drain()
    return table.read().selectExpr(
        KEY, "prediction", _P_FRAUD, "transactionamt", "deviceinfo"
    )


def score_stream_restart(
    spark: SparkSession, data_dir: str, restart_time: str = RESTART_TIME
) -> DataFrame:
    """Score the topic in three runs that share a checkpoint: before a restart, after it, and with no new input."""
    data = Dataset(spark, data_dir)
    run = _Run.new(spark)
    replay = _split_replay_at_restart(data.messages(), restart_time)
    model = data.model()
    for run_no in (1, 2, 3):
        replay.deliver(run_no)
        run.score(replay, model, {"run_no": run_no})
    return run.table.read().selectExpr(
        "msg_partition", "msg_offset", KEY, "run_no", "prediction", _P_FRAUD
    )


def score_live_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the live service: start from the latest offsets, score new messages, and stop on request.

    The archive stands in for the broker, and the session catalog for the database. ``riskloom serve``
    runs the same job against a real broker and database.
    """
    data = Dataset(spark, data_dir)
    run = _Run.new(spark)
    replay = replay_by_offset(data.messages(), _MICRO_BATCHES)
    table = DatabaseTable(spark, _generate_table_name(), WIDE_FORMAT)
    create_namespace(spark, table.name, run.output)
    topic = FolderTopic(replay.inbox, start="latest")
    build_scoring_stream(
        spark, topic, data.model(), table, run.rejects, run.progress
    ).follow(replay.arrivals())
    return table.read().selectExpr(
        "msg_partition", "msg_offset", KEY, "prediction", _P_FRAUD
    )


def stream_model_swap(
    spark: SparkSession, data_dir: str, restart_time: str = RESTART_TIME
) -> DataFrame:
    """Restart the scoring stream with a newly trained model, without rescoring earlier messages."""
    data = Dataset(spark, data_dir)
    run = _Run.new(spark)
    replay = _split_replay_at_restart(data.messages(), restart_time)
    replay.deliver(1)
    run.score(replay, data.model(), {"model_tag": "saved"})

    fit_and_save(modelling_rows(spark, *data.training_paths()), f"{run.folder}/model")
    replay.deliver(2)
    run.score(
        replay, FraudModel.load(spark, f"{run.folder}/model"), {"model_tag": "new"}
    )
    return run.table.read().selectExpr(
        "msg_partition", "msg_offset", KEY, "model_tag", "prediction", _P_FRAUD
    )


def stream_upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest prediction for each payment, handling duplicate, corrected and late messages."""
    data = Dataset(spark, data_dir)
    run = _Run.new(spark)
    build_upsert_stream(
        spark,
        data.topic(_MICRO_BATCHES),
        data.model(),
        run.output,
        run.rejects,
        run.progress,
    ).drain()
    return get_current_prediction_table(spark, run.output).read()


def stream_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scored events, alerts and flagged amounts into hourly windows, including arbitrarily late messages."""
    data = Dataset(spark, data_dir)
    run = _Run.new(spark)
    build_hourly_alert_stream(
        spark, data.topic(_MICRO_BATCHES), data.model(), run.output, run.progress
    ).drain()
    return get_hourly_alerts_table(spark, run.output).read()


def stream_merge_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transaction and identity streams, publish the joined rows, and summarize the messages.

    The inputs are split into batches independently, so either side of the join may arrive first.
    The job is restarted after the first batch.
    """
    run = _Run.new(spark)
    input_dfs = Dataset(spark, data_dir).inputs("test")
    batch_exprs = [
        pmod(xxhash64(KEY, lit(side)), lit(_MICRO_BATCHES))
        for side in range(len(input_dfs))
    ]
    replays = run_concurrently(
        spark, [partial(Replay, df, expr) for df, expr in zip(input_dfs, batch_exprs)]
    )
    streams = [
        read_parquet_stream(spark, replay.inbox, dict(df.dtypes))
        for replay, df in zip(replays, input_dfs)
    ]
    topic = FolderTopic(run.output)
    job = build_join_stream(*streams, topic, run.progress)

    def deliver_batch(batch_no: int) -> None:
        for replay in replays:
            replay.deliver(batch_no)

    deliver_batch(0)
    job.drain()
    job.follow(map(deliver_batch, range(1, _MICRO_BATCHES)))
    output_schema = {
        KEY: "bigint",
        "transactiondt": "int",
        "transactionamt": "double",
        "deviceinfo": "string",
    }
    return describe_messages(topic.read(spark), output_schema).select(
        *output_schema, "null_fields"
    )


def replay_files_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join and publish the CSV feeds, then score the resulting stream into the prediction table."""
    data = Dataset(spark, data_dir)
    run = _Run.new(spark)
    feeds, model = run_concurrently(spark, [data.csv_feeds, data.model])
    score_delivery(
        spark, feeds["identity"], feeds["transaction"], model, run.table, run.folder
    )
    return run.table.read().selectExpr(KEY, "prediction", _P_FRAUD)


def train_publish_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and return each streaming score with the same row's batch score, ``p_batch``.

    Keys are not unique, so rows are joined on a hash of the key and encoded features. A row that
    the stream encodes differently has no match and gets a null ``p_batch``.
    """
    data = Dataset(spark, data_dir)
    run = _Run.new(spark)
    payments_df = data.joined("test")
    topic = FolderTopic(f"{run.folder}/topic")
    model_dir = f"{run.folder}/model"
    fitted_model, _ = run_concurrently(
        spark,
        [
            lambda: fit_and_save(
                modelling_rows(spark, *data.training_paths()), model_dir
            ),
            lambda: publish_payments(payments_df, topic),
        ],
    )
    digest_expr = (
        f"xxhash64({', '.join(map(quote, fitted_model.input_layout))}) AS digest"
    )

    def score_messages() -> DataFrame:
        saved_model = FraudModel.load(spark, model_dir)
        source_topic = FolderTopic.from_archive(spark, topic.path, batches=2)
        build_scoring_stream(
            spark, source_topic, saved_model, run.table, run.rejects, run.progress
        ).drain()
        return checkpoint_dataframe(
            run.table.read().selectExpr(
                KEY, digest_expr, "prediction", _P_FRAUD, "msg_offset"
            )
        )

    def score_batch() -> DataFrame:
        scored_df = fitted_model.score_with_features(
            nullify_non_finite(payments_df), KEY
        )
        return checkpoint_dataframe(
            scored_df.selectExpr(KEY, digest_expr, "p_fraud AS p_batch")
        )

    stream_scores_df, batch_scores_df = run_concurrently(
        spark, [score_messages, score_batch]
    )
    joined_df = balanced_lookup(
        stream_scores_df,
        batch_scores_df.distinct(),
        ["digest", KEY],
        ["msg_offset"],
        "left",
    )
    return joined_df.drop("digest", "msg_offset")
