"""Compaction and archiving for prediction tables, which accumulate one file per streaming micro-batch."""

import math
import uuid
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from riskloom.functions.sql import to_ddl
from riskloom.runtime import run_concurrently
from riskloom.schema import KEY, SCORED_AT
from riskloom.sources.sinks import FileTable
from riskloom.sources.tables import WIDE_FORMAT

OPEN = "open"
COMPACTED = "compacted"
ARCHIVED = "archived"
RETENTION_DAYS = 30
TARGET_FILE_BYTES = 128 * 2**20

_COMPACTED_TAG = "merged"


class PartitionReport(NamedTuple):
    """The state of a date partition and its data file counts before and after maintenance."""

    score_date: date
    state: str
    files_before: int
    files_after: int


def _is_compacted(file_sizes: dict[str, int]) -> bool:
    load_names = {name.rpartition("/")[2].partition(".")[0] for name in file_sizes}
    return len(file_sizes) == 1 or (
        len(load_names) == 1 and load_names.pop().startswith(f"load-{_COMPACTED_TAG}-")
    )


def _execute_plan(table: FileTable, archive: FileTable, plan_file: str) -> None:
    """Rewrite the files listed in a plan. Each step skips work completed by an earlier attempt."""
    table_dir = table.folder()
    load_id = plan_file.removesuffix(".json")
    plan = table_dir.read_json(f"_plans/{plan_file}")
    target = archive if plan["archive"] else table
    if not target.is_committed(load_id):
        paths = [f"{table_dir.path}/{name}" for name in plan["files"]]
        df = table.spark.read.load(paths, WIDE_FORMAT, to_ddl(table.layout()))
        target.commit(df.repartitionByRange(plan["parts"], KEY, SCORED_AT), load_id)
    if plan["archive"]:
        archive.reveal(load_id)
    for name in filter(table_dir.has, plan["files"]):
        table_dir.rename(name, f"_retired/{load_id}/{name.rpartition('/')[2]}")
    target.reveal(load_id)
    table_dir.rename(f"_plans/{plan_file}", f"_retired/{load_id}/_plan.json")


def _execute_pending_plans(table: FileTable, archive: FileTable) -> None:
    plan_files = table.folder().names("_plans/*.json")
    run_concurrently(
        table.spark,
        [partial(_execute_plan, table, archive, plan_file) for plan_file in plan_files],
    )


def maintain_table(
    table: FileTable,
    archive: FileTable,
    retention_days: int = RETENTION_DAYS,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[PartitionReport]:
    """Compact closed date partitions in key order and archive those older than ``retention_days``.

    The latest partition is open and left untouched, so a stream can keep appending. Each change is first
    recorded as a plan, which the next run completes if this one is interrupted. Nothing is deleted:
    replaced files move to the table's ``_retired`` directory, which can be purged at any time.
    """
    if not table.is_dated():
        raise ValueError(
            f"Only a table that is stored by day can be maintained, which takes the column {SCORED_AT}."
        )
    archive.make_room(table.layout())
    if archive.folder().uri() == table.folder().uri() or not archive.is_dated():
        raise ValueError("The archive must be another table that is stored by day.")
    _execute_pending_plans(table, archive)

    files_before, states = table.files_by_day(), {}
    for day, file_sizes in files_before.items():
        age = max(files_before) - day
        states[day] = (
            OPEN
            if not age
            else ARCHIVED if age > timedelta(retention_days) else COMPACTED
        )
        if states[day] == ARCHIVED or (
            states[day] == COMPACTED and not _is_compacted(file_sizes)
        ):
            num_output_files = math.ceil(sum(file_sizes.values()) / target_file_bytes)
            plan = {
                "files": list(file_sizes),
                "parts": num_output_files,
                "archive": states[day] == ARCHIVED,
            }
            table.folder().commit_json(
                f"_plans/{_COMPACTED_TAG}-{uuid.uuid4().hex}.json", plan
            )
    _execute_pending_plans(table, archive)

    files_after = archive.files_by_day() | table.files_by_day()
    return [
        PartitionReport(day, state, len(files_before[day]), len(files_after[day]))
        for day, state in sorted(states.items())
    ]
