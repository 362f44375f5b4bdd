"""Tests for partition pruning, compaction and archiving of a date-partitioned prediction table."""

from datetime import date, datetime
from itertools import count

import pyarrow.orc
import pytest
from pyspark.sql.functions import col

from riskloom.jobs.maintenance import maintain_table
from riskloom.sources.catalogs import CatalogTable
from riskloom.sources.files import Folder
from riskloom.sources.sinks import FolderTable
from tests.support import assert_rows_equal, get_physical_plan

OLD, CLOSED, OPEN = (date(2024, 3, day) for day in (1, 2, 4))
ROWS = [
    (key, datetime(2024, 3, day.day, 23, 30))
    for key in (9, 3, 3, 5)
    for day in (OLD, CLOSED, OPEN)
]


@pytest.fixture(params=["folder", "catalog"])
def tables(request, spark, table, tmp_path):
    """Return a live table with each daily partition written in two batches, and its archive table."""
    if request.param == "folder":
        live, archive = (
            FolderTable(spark, str(tmp_path / name)) for name in ("live", "archive")
        )
    else:
        live, archive = (
            CatalogTable(spark, f"{tmp_path.name}.{name}", str(tmp_path))
            for name in ("live", "archive")
        )
    live.create_if_missing({"transactionid": "bigint", "scored_at": "timestamp_ntz"})
    for batch_id, batch in enumerate((ROWS[:6], ROWS[6:])):
        live.append(
            table("transactionid bigint, scored_at timestamp_ntz", *batch).coalesce(1),
            str(batch_id),
        )
    return live, archive


def assert_live_and_archive_rows(live, archive):
    assert_rows_equal(
        live.read().drop("score_date"), [row for row in ROWS if row[1].date() != OLD]
    )
    assert_rows_equal(
        archive.read().drop("score_date"), [row for row in ROWS if row[1].date() == OLD]
    )


def test_compacts_closed_partitions_in_key_order_and_archives_expired_partitions(
    tables, tmp_path
):
    live, archive = tables
    open_files = live.files_by_day()[OPEN]
    report = maintain_table(live, archive, retention_days=2)
    assert report == [
        (OLD, "archived", 2, 1),
        (CLOSED, "compacted", 2, 1),
        (OPEN, "open", 2, 2),
    ]
    assert_live_and_archive_rows(live, archive)
    (compacted_file,) = live.files_by_day()[CLOSED]
    assert pyarrow.orc.read_table(tmp_path / "live" / compacted_file)[
        "transactionid"
    ].to_pylist() == [3, 3, 5, 9]

    after_first_run = live.files_by_day(), archive.files_by_day()
    live.append(live.read(), "0")
    maintain_table(live, archive, retention_days=2)
    assert (
        live.files_by_day(),
        archive.files_by_day(),
    ) == after_first_run and after_first_run[0][OPEN] == open_files


def test_date_filter_prunes_other_partitions(tables, tmp_path):
    live, _ = tables
    for name in live.files_by_day()[OLD]:
        (tmp_path / "live" / name).write_text("made up for the test: not a data file")
    partition_df = live.read().filter(col("score_date") == CLOSED)
    assert len(partition_df.collect()) == 4 and "PartitionFilters" in get_physical_plan(
        partition_df
    )


def test_interrupted_runs_do_not_lose_or_duplicate_rows(tables, monkeypatch):
    original_rename, failures = Folder.rename, 0

    def make_failing_rename(call_counter):
        return lambda *args: original_rename(*args) if next(call_counter) < 2 else 1 / 0

    while True:
        monkeypatch.setattr(Folder, "rename", make_failing_rename(count()))
        try:
            maintain_table(*tables, retention_days=2)
            break
        except ZeroDivisionError:
            failures += 1
    assert failures > 3
    assert_live_and_archive_rows(*tables)


def test_rejects_archiving_table_to_itself(tables):
    with pytest.raises(ValueError, match="another table"):
        maintain_table(tables[0], tables[0])
