"""Schema manifests: the column lists shared by producers, the scoring stream and its output table."""

import csv
import io

from pyspark.sql import DataFrame, SparkSession

from riskloom.schema import KEY, LABEL, SCORE_SCHEMA, SchemaDict, get_feature_schema
from riskloom.sources.files import Folder
from riskloom.sources.tables import collect_at_most

RAW_STAGE = "event_raw"
FINAL_STAGE = "final"

MAX_COLUMNS = 20_000

# Type names supported in a manifest, and their aliases.
_TYPE_NAMES = ("int", "bigint", "float", "double", "boolean", "timestamp", "string")
_TYPE_ALIASES = {"integer": "int", "long": "bigint"}


def resolve_type(type_name: str) -> str:
    """Map a manifest type name to a Spark type, ignoring case. Unknown names default to string."""
    name = _TYPE_ALIASES.get(type_name.lower(), type_name.lower())
    return name if name in _TYPE_NAMES else "string"


def collect_manifest_entries(manifest_df: DataFrame) -> list[tuple[str, int, str]]:
    """Collect a manifest table as ``(column_name, column_no, Spark type)`` tuples, in column order."""
    rows = sorted(
        collect_at_most(manifest_df, MAX_COLUMNS, "manifest columns"),
        key=lambda row: row.column_no,
    )
    return [
        (row.column_name, row.column_no, resolve_type(row.data_type)) for row in rows
    ]


def build_stage_schemas(training_schema: SchemaDict) -> dict[str, SchemaDict]:
    """Build a training table's raw schema and encoded feature schema, each sorted by column name."""
    return {
        RAW_STAGE: dict(sorted(training_schema.items())),
        FINAL_STAGE: dict.fromkeys(
            sorted(get_feature_schema(training_schema)), "double"
        ),
    }


def build_event_schema(raw_schema: SchemaDict) -> SchemaDict:
    """Build the message schema: the key (always ``bigint``) and the features, excluding the label."""
    return {KEY: "bigint"} | {
        name: dtype for name, dtype in raw_schema.items() if name not in (KEY, LABEL)
    }


def build_prediction_schema(feature_schema: SchemaDict) -> SchemaDict:
    """Build the schema of a prediction table that stores the given features in encoded form."""
    return SCORE_SCHEMA | dict.fromkeys(feature_schema, "double")


def write_manifests(
    spark: SparkSession, training_schema: SchemaDict, path: str
) -> None:
    """Write each stage as a CSV of names and types and a JSON list of names, plus the derived schemas."""
    folder = Folder(spark, path)
    stages = build_stage_schemas(training_schema)
    for stage, schema in stages.items():
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(
            [("column_name", "data_type"), *schema.items()]
        )
        folder.write_text(f"{stage}_columns.csv", buffer.getvalue())
        folder.write_json(f"{stage}_names.json", list(schema))
    folder.write_json("event_schema.json", build_event_schema(stages[RAW_STAGE]))
    folder.write_json(
        "prediction_table.json", build_prediction_schema(stages[FINAL_STAGE])
    )


def read_manifest(spark: SparkSession, path: str, stage: str) -> SchemaDict:
    """Read the schema that :func:`write_manifests` wrote for a stage."""
    text = Folder(spark, path).read_text(f"{stage}_columns.csv")
    return {
        row["column_name"]: row["data_type"]
        for row in csv.DictReader(io.StringIO(text))
    }
