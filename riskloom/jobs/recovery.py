"""Reprocess the reject table, scoring messages whose only defect is the key's name or type."""

import uuid

from pyspark.sql.functions import col, lit

from riskloom.model.fraud_model import FraudModel
from riskloom.operators.events import (
    REJECT_SCHEMA,
    flatten,
    parse_messages,
    with_repaired_keys,
)
from riskloom.schema import KEY, LINEAGE_SCHEMA, POSITION_SCHEMA, SchemaDict
from riskloom.sources.manifests import build_prediction_schema
from riskloom.sources.sinks import AppendTable, FileTable

RESOLVED_SCHEMA: SchemaDict = REJECT_SCHEMA | {
    "recovered": "boolean",
    "repaired_key": "bigint",
    "recovery_id": "string",
}

_PENDING_LOAD_FILE = "_unfinished.json"


def _resolve_rejects(
    rejects: AppendTable,
    model: FraudModel,
    predictions: AppendTable,
    resolved: FileTable,
) -> None:
    """Process unresolved rejects under a load id that is reused until both tables have committed the load."""
    table_dir = resolved.folder()
    load_id = table_dir.remember(
        _PENDING_LOAD_FILE, lambda: f"recovery-{uuid.uuid4().hex}"
    )

    unresolved = rejects.read().join(
        resolved.read(), ["msg_partition", "msg_offset"], "left_anti"
    )
    repair_results = with_repaired_keys(
        parse_messages(unresolved, {}, model.spellings), model.key
    )
    resolved.append(
        repair_results.withColumns(
            {"repaired_key": col("event")[KEY], "recovery_id": lit(load_id)}
        ),
        load_id,
    )

    recovered = resolved.read().filter(
        col("recovered") & (col("recovery_id") == load_id)
    )
    if not recovered.isEmpty():
        parsed = parse_messages(recovered, model.input_layout, model.spellings)
        events = flatten(parsed, *POSITION_SCHEMA, "repaired_key").withColumn(
            KEY, col("repaired_key")
        )
        predictions.append(
            model.score_with_features(events, KEY, *POSITION_SCHEMA), load_id
        )
    table_dir.rename(_PENDING_LOAD_FILE, f"_finished/{load_id}.json")


def recover_rejects(
    rejects: AppendTable,
    model: FraudModel,
    predictions: AppendTable,
    resolved: FileTable,
) -> None:
    """Score the rejects whose key can be repaired, and record every reject with its raw value in ``resolved``.

    The reject table is never modified. Any interrupted run is completed first, so rerunning the job
    does not append duplicate predictions.
    """
    resolved.create_if_missing(RESOLVED_SCHEMA)
    predictions.make_room(
        build_prediction_schema(model.encoder.layout), extras=LINEAGE_SCHEMA
    )
    if resolved.folder().has(_PENDING_LOAD_FILE):
        _resolve_rejects(rejects, model, predictions, resolved)
    _resolve_rejects(rejects, model, predictions, resolved)
