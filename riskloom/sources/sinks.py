"""Append-only output tables with idempotent loads."""

import re
import uuid
from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import to_ddl, quote, utc_sql
from riskloom.schema import (
    KEY,
    SCORE_SCHEMA,
    SCORED_AT,
    SchemaDict,
    normalize_column_case,
)
from riskloom.sources.files import Folder, VersionLog
from riskloom.sources.tables import WIDE_FORMAT

SCORE_DATE = "score_date"


class AppendTable(ABC):
    """An append-only table that aligns each load to its schema by column name.

    Extra columns are dropped. Missing columns are filled with nulls, except that the key and score
    columns are required and ``scored_at`` defaults to the current time. A table with a payment key
    rejects null keys and sorts every file by key. Write errors propagate to the caller.
    """

    @abstractmethod
    def create_if_missing(self, schema: SchemaDict) -> None:
        """Create the table if it does not exist. An existing table keeps its schema and data."""

    @abstractmethod
    def layout(self) -> SchemaDict:
        """Return the schema that loads are aligned to."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current rows."""

    @abstractmethod
    def _add_columns(self, schema: SchemaDict) -> None:
        """Add columns, which are null for existing rows."""

    @abstractmethod
    def _store(self, df: DataFrame, load_id: str) -> None:
        """Write a load exactly once. ``df`` is already aligned to the table's schema."""

    def make_room(self, schema: SchemaDict, extras: SchemaDict | None = None) -> None:
        """Create or evolve the table to include the columns of ``schema`` and, if permitted, ``extras``."""
        target_schema = schema | (extras or {})
        self.create_if_missing(target_schema)
        existing = set(normalize_column_case(self.layout(), target_schema))
        if missing := {
            name: dtype for name, dtype in target_schema.items() if name not in existing
        }:
            self._add_columns(missing)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append a load. Retrying with the same ``load_id`` does not duplicate rows."""
        if load_id and not re.fullmatch(r"[\w-]+", load_id):
            raise ValueError(
                f"A load id consists of letters, digits, '_' and '-', unlike {load_id!r}."
            )
        schema = self.layout()
        sources = {SCORED_AT: utc_sql()} | {
            name: quote(name) for name in normalize_column_case(df.columns, schema)
        }
        if missing := [
            name for name in SCORE_SCHEMA if name in schema and name not in sources
        ]:
            raise ValueError(f"A load without {', '.join(missing)} cannot be stored.")
        exprs = {
            name: f"CAST({sources.get(name, 'NULL')} AS {dtype})"
            for name, dtype in schema.items()
        }
        if KEY in schema:
            exprs[KEY] = (
                f"coalesce({exprs[KEY]}, raise_error('A row without {KEY} cannot be stored.'))"
            )
        aligned_df = df.selectExpr(
            *[f"{expr} AS {quote(name)}" for name, expr in exprs.items()]
        )
        self._store(aligned_df, load_id or uuid.uuid4().hex)


def sort_partitions_by_key(df: DataFrame, *leading_cols: str) -> DataFrame:
    sort_cols = [*leading_cols, KEY] if KEY in df.columns else leading_cols
    return df.sortWithinPartitions(*sort_cols) if sort_cols else df


class FileTable(AppendTable):
    """A table stored as a folder of ORC files, partitioned by ``score_date`` if created with ``scored_at``.

    A load is written to a staging folder and committed by a single rename to ``_loads/<load id>``. Its
    files are then moved into the table. Retrying a committed load only completes any remaining moves.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def folder(self) -> Folder:
        """Return the table's root folder."""

    @abstractmethod
    def is_dated(self) -> bool:
        """Return whether the table is partitioned by date."""

    @abstractmethod
    def _announce(self, days: list[date]) -> None:
        """Register the given date partitions so that readers can find them."""

    def _days(self, subfolder: str = "") -> list[date]:
        names = self.folder().names(f"{subfolder}{SCORE_DATE}=*")
        return [date.fromisoformat(name.partition("=")[2]) for name in names]

    def files_by_day(self) -> dict[date, dict[str, int]]:
        """Return the data file sizes in bytes for each non-empty date partition, keyed by table-relative path."""
        folder = self.folder()
        sizes = {
            day: folder.sizes(f"{SCORE_DATE}={day}/load-*") for day in self._days()
        }
        return {
            day: {f"{SCORE_DATE}={day}/{name}": files[name] for name in files}
            for day, files in sizes.items()
            if files
        }

    def is_committed(self, load_id: str) -> bool:
        return self.folder().has(f"_loads/{load_id}")

    def commit(self, df: DataFrame, load_id: str) -> None:
        """Stage and commit a load without making it visible to readers."""
        folder = self.folder()
        staging = f"_loads/_attempt-{uuid.uuid4().hex}"
        part_cols = [SCORE_DATE] if self.is_dated() else []
        load_df = df.withColumns(
            {
                name: F.expr(f"date(coalesce({SCORED_AT}, {utc_sql()}))")
                for name in part_cols
            }
        )
        sort_partitions_by_key(load_df, *part_cols).write.save(
            f"{folder.path}/{staging}", WIDE_FORMAT, partitionBy=part_cols
        )
        folder.rename(staging, f"_loads/{load_id}")

    def reveal(self, load_id: str) -> None:
        """Publish a committed load by moving its files into the table."""
        folder = self.folder()
        load_dir = f"_loads/{load_id}/"
        days = self._days(load_dir)
        for partition_dir in ["", *[f"{SCORE_DATE}={day}/" for day in days]]:
            for name in folder.names(f"{load_dir}{partition_dir}part-*"):
                folder.rename(
                    f"{load_dir}{partition_dir}{name}",
                    f"{partition_dir}load-{load_id}.{name}",
                )
        self._announce(days)

    def _store(self, df: DataFrame, load_id: str) -> None:
        if not self.is_committed(load_id):
            self.commit(df, load_id)
        self.reveal(load_id)


class FolderTable(FileTable):
    """A path-based table that stores its schema alongside its data files and needs no catalog."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self._folder = Folder(spark, path)
        self._layouts = VersionLog(spark, f"{path}/_layouts")

    def folder(self) -> Folder:
        return self._folder

    def is_dated(self) -> bool:
        return SCORED_AT in self._layouts.record(1)

    def create_if_missing(self, schema: SchemaDict) -> None:
        if not self._layouts.latest()[0]:
            self._layouts.commit(1, schema)

    def layout(self) -> SchemaDict:
        _, schema = self._layouts.latest()
        if schema is None:
            raise FileNotFoundError(f"{self._folder.path} holds no table.")
        return schema

    def read(self) -> DataFrame:
        schema = to_ddl(
            self.layout() | ({SCORE_DATE: "date"} if self.is_dated() else {})
        )
        return self.spark.read.load(self._folder.path, WIDE_FORMAT, schema)

    def _add_columns(self, schema: SchemaDict) -> None:
        self._layouts.add(self.layout() | schema)

    def _announce(self, days: list[date]) -> None:
        """Do nothing, since readers discover partitions by listing the folder."""
