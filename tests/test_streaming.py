"""Streaming tests for restarts, crash recovery and late data. All messages are synthetic."""

import json
import os
import time
from dataclasses import replace
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.functions.sql import to_ddl
from riskloom.jobs.delivery import score_delivery
from riskloom.jobs.recovery import recover_rejects
from riskloom.model.encoder import Encoder, Feature
from riskloom.schema import MESSAGE_SCHEMA
from riskloom.sources.catalogs import CatalogTable
from riskloom.sources.sinks import FolderTable
from riskloom.sources.topics import FolderTopic
from riskloom.streaming.alerts import build_hourly_alert_stream, get_hourly_alerts_table
from riskloom.streaming.pairing import build_join_stream, read_parquet_stream
from riskloom.streaming.preprocessing import build_encoding_stream
from riskloom.streaming.scoring import (
    get_current_prediction_table,
    build_scoring_stream,
    build_upsert_stream,
)
from tests.support import assert_rows_equal, p_fraud, build_toy_model

NOON = datetime(2024, 4, 1, 12)


def payment(key, amount=5.0, device="phone"):
    return json.dumps(
        {"transactionid": key, "transactionamt": amount, "deviceinfo": device}
    ).encode()


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "topic").mkdir()
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def send(table, topic):
    offsets = count()

    def send_values(*values, at=NOON):
        rows = [(0, next(offsets), at, b"3", value) for value in values]
        table(to_ddl(MESSAGE_SCHEMA), *rows).coalesce(1).write.parquet(
            topic.path, "append"
        )

    return send_values


@pytest.fixture
def output(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "output"))


@pytest.fixture
def rejects(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "rejects"))


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


def backdate_latest_file(directory, days=30):
    latest_file = max(Path(directory).glob("*.parquet"), key=os.path.getmtime)
    os.utime(latest_file, (time.time() - days * 86_400,) * 2)


def keys(table):
    return sorted(row.transactionid for row in table.read().collect())


def test_predictions_store_encoded_features_and_rejects_store_raw_message(
    spark, topic, send, output, rejects, progress, capsys
):
    send(payment(1, None, "tablet"), b"\xff")
    build_scoring_stream(
        spark,
        topic,
        build_toy_model(),
        output,
        rejects,
        progress,
        tags={"model_tag": "toy"},
        preview=5,
    ).drain()
    score = p_fraud(-0.7)
    predictions = (
        output.read()
        .filter("score_date = date(scored_at)")
        .drop("scored_at", "score_date")
    )
    assert_rows_equal(
        predictions, [(1, 0.0, [1 - score, score], 50.0, 7.0, 2.0, "toy", 0, 0, NOON)]
    )
    assert_rows_equal(rejects.read(), [(0, 1, NOON, b"3", b"\xff", "malformed")])
    assert "|transactionid|prediction|" in capsys.readouterr().out


def test_scores_late_file_with_old_modification_time(
    spark, topic, send, output, rejects, progress
):
    job = build_scoring_stream(
        spark, topic, build_toy_model(), output, rejects, progress
    )
    send(payment(1))
    job.drain()
    send(payment(2))
    backdate_latest_file(topic.path)
    job.drain()
    assert keys(output) == [1, 2]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_model_swap_evolves_schema_without_dropping_columns(
    spark, topic, send, output, rejects, progress, tmp_path, in_catalog
):
    output = (
        CatalogTable(spark, f"{tmp_path.name}.predictions") if in_catalog else output
    )
    old_model = build_toy_model()
    new_model = replace(
        old_model,
        encoder=Encoder(
            (*old_model.trimmed().encoder.features, Feature("velocity", "double"))
        ),
        key="Ref",
    )
    send(payment(1))
    build_scoring_stream(spark, topic, old_model, output, rejects, progress).drain()
    send(b'{"Ref": 2, "Speed": 9}')
    options = {"tags": {"model_tag": "new"}, "spellings": {"velocity": "Speed"}}
    build_scoring_stream(
        spark, topic, new_model, output, rejects, progress, **options
    ).drain()
    predictions = output.read().select(
        "transactionid", "card1", "velocity", "model_tag"
    )
    assert_rows_equal(predictions, [(1, 7.0, None, None), (2, None, 9.0, "new")])


def test_score_delivery_is_idempotent(spark, output, tmp_path):
    (tmp_path / "t.csv").write_text(
        "TransactionID,TransactionAmt,card1\n1,500,1\n2,n/a,1\ncut\n"
    )
    (tmp_path / "i.csv").write_text("TransactionID,DeviceInfo\n1,phone\n2,phone\n")
    for _ in range(2):
        score_delivery(
            spark,
            str(tmp_path / "i.csv"),
            str(tmp_path / "t.csv"),
            build_toy_model(),
            output,
            str(tmp_path),
        )
        assert_rows_equal(
            output.read().select("transactionid", "prediction"), [(1, 1.0), (2, 0.0)]
        )
        assert (
            FolderTable(spark, str(tmp_path / "merged_rejects" / "transaction"))
            .read()
            .count()
            == 1
        )


def test_rejects_with_one_repairable_key_are_scored_once(
    spark, topic, send, output, rejects, progress, monkeypatch
):
    cases = {
        b'{"Transaction_ID": 12.0, "transactionamt": 500, "card1": NaN}': 12,
        b'{"transactionid": "013", "TRANSACTIONID": 1.3e1, "_transactionid": "x"}': 13,
        b'{"TransactionID": 1, "TransactionID": -14}': -14,
        b'{"\\u0054ransactionid": "9007199254740992"}': 2**53,
        b'{"TransactionID": 9007199254740992}': None,
        b'{"transactionid": "1", "TransactionID": 2}': None,
        b'{"transactionid": "12.0", "TransactionID": 1.5, "transaction_id": true, "a": {"transactionid": 1}}': None,
        b'{"transactionid": "-1", "TransactionID": "99999999999999999999", "note": "\\"transactionid\\": 1"}': None,
        b'{"TransactionID": 1': None,
    }
    job = build_scoring_stream(
        spark, topic, build_toy_model(), output, rejects, progress
    )
    processed_rejects, (first_message, *remaining_messages) = (
        FolderTable(spark, f"{progress}-settled"),
        cases,
    )
    send(first_message)
    job.drain()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(output, "reveal", lambda load_id: 1 / 0)
        recover_rejects(rejects, build_toy_model(), output, processed_rejects)
    send(*remaining_messages)
    job.drain()
    for _ in range(2):
        recover_rejects(rejects, build_toy_model(), output, processed_rejects)
    assert_rows_equal(
        processed_rejects.read().select("msg_value", "repaired_key"), cases.items()
    )
    assert_rows_equal(
        output.read().select("transactionid", "prediction"),
        [(12, 1.0), (13, 0.0), (-14, 0.0), (2**53, 0.0)],
    )


def test_micro_batch_without_events_writes_no_predictions(
    spark, topic, send, output, rejects, progress, tmp_path
):
    job = build_scoring_stream(
        spark, topic, build_toy_model(), output, rejects, progress
    )
    for values in ([], [b"ping"]):
        send(*values)
        job.drain()
    assert [
        len(list((tmp_path / name).glob("_loads/*"))) for name in ("output", "rejects")
    ] == [0, 1]


@pytest.mark.parametrize("failing", ["output", "rejects"])
def test_crash_after_write_fails_job_and_restart_writes_no_duplicates(
    spark, topic, send, output, rejects, progress, monkeypatch, failing
):
    failing_sink = {"output": output, "rejects": rejects}[failing]

    def append_then_crash(df, load_id):
        FolderTable.append(failing_sink, df, load_id)
        raise OSError("connection lost")

    job = build_scoring_stream(
        spark, topic, build_toy_model(), output, rejects, progress
    )
    send(payment(1), payment(1), b"")
    monkeypatch.setattr(failing_sink, "append", append_then_crash)
    with pytest.raises(StreamingQueryException, match="connection lost"):
        job.drain()
    assert failing_sink.read().count() > 0

    monkeypatch.undo()
    send(payment(2))
    job.drain()
    assert (keys(output), rejects.read().count()) == ([1, 1, 2], 1)


def test_new_checkpoint_does_not_overwrite_earlier_loads(
    spark, topic, send, output, rejects, progress
):
    send(payment(1))
    build_scoring_stream(
        spark, topic, build_toy_model(), output, rejects, progress
    ).drain()
    topic_from_latest = FolderTopic(topic.path, start="latest")
    for message in (payment(2), payment(3)):
        job = build_scoring_stream(
            spark,
            topic_from_latest,
            build_toy_model(),
            output,
            rejects,
            f"{progress}-new",
        )
        job.drain()
        send(message)
    assert keys(output) == [1, 2]


def test_running_query_scores_new_messages_until_stopped(
    spark, topic, send, output, rejects, progress
):
    query = build_scoring_stream(
        spark, topic, build_toy_model(), output, rejects, progress
    ).start()
    try:
        send(payment(1))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert keys(output) == [1]


def test_upsert_ignores_stale_out_of_order_event(
    spark, topic, send, rejects, progress, tmp_path
):
    path = str(tmp_path / "current")
    send(payment(1, 5.0), payment(1, 500.0))
    build_upsert_stream(
        spark, topic, build_toy_model(), path, rejects, progress
    ).drain()
    send(payment(1, 5.0), at=datetime(2024, 3, 1))
    for checkpoint in (progress, f"{progress}-replayed"):
        build_upsert_stream(
            spark, topic, build_toy_model(), path, rejects, checkpoint
        ).drain()
        assert_rows_equal(
            get_current_prediction_table(spark, path).read(),
            [(1, NOON, 0, 1, 1.0, p_fraud(0.8))],
        )


def test_hourly_counts_survive_restart_and_include_very_late_events(
    spark, topic, send, progress, tmp_path
):
    path = str(tmp_path / "hours")
    later_hour = datetime(2027, 3, 28, 2)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    send(payment(1, 500.0))
    send(payment(2, None), at=later_hour)
    build_hourly_alert_stream(spark, topic, build_toy_model(), path, progress).drain()
    assert get_hourly_alerts_table(spark, path).read().count() == 2

    send(payment(1, 200.0), b"ping", at=datetime(2024, 4, 1, 12, 59, 59))
    build_hourly_alert_stream(spark, topic, build_toy_model(), path, progress).drain()
    hourly_alerts = get_hourly_alerts_table(spark, path).read()
    assert_rows_equal(
        hourly_alerts,
        [(NOON, 2, 2, p_fraud(0.8), 700.0), (later_hour, 1, 0, p_fraud(-1.2), 0.0)],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_category_codes_vary_by_micro_batch_only_when_refitted(
    spark, topic, send, rejects, tmp_path
):
    send(payment(1), payment(2), payment(3, device="tablet"))
    send(payment(4, device="tablet"), payment(5, device=None))

    def encode_and_collect(name, column, **options):
        sink = FolderTable(spark, str(tmp_path / name))
        source = FolderTopic(topic.path, files_per_batch=1)
        checkpoint = str(tmp_path / f"{name}-progress")
        build_encoding_stream(
            spark,
            source,
            build_toy_model().encoder,
            sink,
            rejects,
            checkpoint,
            **options,
        ).drain()
        return [
            code
            for (code,) in sink.read()
            .orderBy("transactionid")
            .selectExpr(column)
            .collect()
        ]

    assert encode_and_collect("frozen", "features[2]") == [0, 0, 2, 2, 1]
    assert encode_and_collect("refitted", "deviceinfo", refit=True) == [0, 0, 1, 0, 1]


def test_stream_join_keeps_state_across_restarts_and_publishes_each_pair_once(
    spark, table, progress, tmp_path
):
    schemas = {
        side: {"transactionid": "bigint", side: "int"}
        for side in ("amounts", "devices")
    }
    topic = FolderTopic(str(tmp_path / "pairs"))
    batches = [
        {"amounts": [(1, 10)] * 20 + [(3, 30)], "devices": [(2, 200), (1, 100)]},
        {"amounts": [(2, 20)], "devices": [(1, 101), (4, 400)]},
    ]
    first_run_options = {"transaction_shares": 3, "identity_shares": 2}
    for batch, options in zip(batches, [first_run_options, {}]):
        for side, rows in batch.items():
            table(to_ddl(schemas[side]), *rows).coalesce(1).write.parquet(
                str(tmp_path / side), "append"
            )
            if options is not first_run_options:
                backdate_latest_file(tmp_path / side)
        streams = [
            read_parquet_stream(spark, str(tmp_path / side), schema)
            for side, schema in schemas.items()
        ]
        build_join_stream(*streams, topic, progress, **options).drain()
    pairs = [json.loads(row.msg_value).values() for row in topic.read(spark).collect()]
    assert_rows_equal(pairs, [(1, 10, 100)] * 20 + [(1, 10, 101)] * 20 + [(2, 20, 200)])


def test_stream_join_splits_key_that_becomes_hot_after_start(spark, progress, tmp_path):
    topic = FolderTopic(str(tmp_path / "pairs"))
    sides = ("amounts", "devices")
    for row_counts in [(0, 1), (4000, 0)]:
        for side, row_count in zip(sides, row_counts):
            df = spark.range(row_count, numPartitions=1).selectExpr(
                "7L AS transactionid", f"1 AS {side}"
            )
            df.write.parquet(str(tmp_path / side), "append")
        streams = [
            read_parquet_stream(
                spark, str(tmp_path / s), {"transactionid": "bigint", s: "int"}
            )
            for s in sides
        ]
        build_join_stream(*streams, topic, progress).drain()
    pairs_per_task = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "pairs").glob("*.parquet")
    ]
    assert sum(pairs_per_task) == 4000 and max(pairs_per_task) < 2000


def test_partitioned_archive_streams_in_place(spark, table, tmp_path):
    messages = table(
        to_ddl(MESSAGE_SCHEMA),
        *[(0, key, NOON, None, payment(key)) for key in range(6)],
    )
    messages.selectExpr("*", "msg_offset AS day").write.parquet(
        str(tmp_path / "archive"), partitionBy="day"
    )
    archive = FolderTopic.from_archive(spark, str(tmp_path / "archive"), batches=3)
    assert archive.path.startswith(str(tmp_path)) and (
        archive.files_per_batch,
        archive.read(spark).count(),
    ) == (2, 6)


@pytest.mark.parametrize("files", [1, 7])
def test_archive_streams_in_multiple_micro_batches_regardless_of_file_count(
    spark, topic, send, output, rejects, progress, tmp_path, files
):
    for file_index in range(files):
        send(*map(payment, range(file_index, 35, files)))
    archive = FolderTopic.from_archive(spark, topic.path, batches=3)
    build_scoring_stream(
        spark, archive, build_toy_model(), output, rejects, progress
    ).drain()
    assert keys(output) == list(range(35))
    assert len(list((tmp_path / "output").glob("_loads/*"))) >= 3
