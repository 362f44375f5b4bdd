"""Generate a dirty copy of a dataset with extra nulls, duplicates and schema-valid edge-case values."""

import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NAN

_UNCHANGED_TABLES = ("model_features", "model_nodes", "schema_manifest")
_RAW_INPUTS = (
    "train_transaction",
    "train_identity",
    "test_transaction",
    "test_identity",
)

# All values below are synthetic test data.
_EDGE_CASE_VALUES = {
    "transactionid": [0, -7, 2**53],
    "isfraud": [None, 2, -1],
    "transactiondt": [None, -5],
    "transactionamt": [None, NAN, 0.0, -3.25],
    "productcd": [None, "", "UNKNOWN", " gd"],
    "card1": [None, -1],
    "devicetype": [None, "", "all", "${env:HOME}"],
    "deviceinfo": ['"NaN"', "a\r\nb", "it's {x}", "\U0001f4b3", "\uff21", "NaN, NaN"],
    "probability": [
        [],
        [0.5],
        [0.5, 0.5],
        [None, None],
        [-0.5, 1.5],
        [1.0, 0.0],
        [0.0, 1.0],
        [0.93, 0.07, 0.1],
    ],
    "prediction": [None],
    "model_tag": ["R1", ""],
    "msg_key": [None, b""],
    "msg_time": [datetime(2024, 3, 31, 2, 30), datetime(2024, 4, 1)],
    "msg_value": [
        b" ",
        b"{}",
        b'{"transactionid": 11} trailing',
        b'[{"transactionid": 11}]',
        b'{"transactionid": 11, "deviceinfo": "\xff"}',
        b'{"transactionid": 11, "transactionamt": "NaN", "productcd": true, "deviceinfo": "\\"NaN\\""}\n',
        b'{"transactionid": -11, "transactionamt": 7, "card1": 1e3, "": 1}',
    ],
}
_EDGE_CASE_LINES = [
    (0, None),
    (1, "   "),
    (2, "#,"),
    (3, "9223372036854775808" + "," * 40),
    (4, '"12"' + "," * 40),
]


def _inject_edge_case_values(rows: list[dict], rng: random.Random) -> list[dict]:
    for column in sorted(rows[0].keys() & _EDGE_CASE_VALUES.keys()):
        for value in _EDGE_CASE_VALUES[column] * 3:
            rng.choice(rows)[column] = value
    return rows


def _inject_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    duplicates = rng.sample(rows, len(rows) // 30)
    conflicts = [
        row | {"transactionid": rng.choice(rows)["transactionid"]}
        for row in rng.sample(rows, len(rows) // 30)
    ]
    return rows + duplicates + conflicts


def _inject_edge_case_files(lines: list[dict]) -> list[dict]:
    header = next(
        line for line in lines if line["feed"] == "identity" and line["line_no"] == 0
    )
    edge_case_lines = [
        header
        | {
            "file_name": "007 a+b%20.csv",
            "line_no": line_no,
            "line_text": text or header["line_text"],
        }
        for line_no, text in _EDGE_CASE_LINES
    ]
    return [*lines, *edge_case_lines, header | {"file_name": "header_only.csv"}]


def write_dirty_dataset(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)
    for name in _UNCHANGED_TABLES:
        shutil.copyfile(source_dir / f"{name}.parquet", target_dir / f"{name}.parquet")
    for name in (*_RAW_INPUTS, "score_history", "payment_messages", "csv_lines"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = _inject_edge_case_values(table.to_pylist(), rng)
        if name == "csv_lines":
            rows = _inject_edge_case_files(rows)
        elif name != "payment_messages":
            rows = _inject_duplicates(rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
