"""Prediction tables registered in a Spark catalog as ``[catalog.]namespace.table``."""

import json
from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, md5, row_number, struct, to_json

from riskloom.functions.sql import to_ddl, quote
from riskloom.runtime import checkpoint_dataframe
from riskloom.schema import KEY, SCORED_AT, SchemaDict
from riskloom.sources.files import Folder
from riskloom.sources.sinks import (
    SCORE_DATE,
    AppendTable,
    FileTable,
    sort_partitions_by_key,
)
from riskloom.sources.tables import WIDE_FORMAT

LOAD_ID = "load_id"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _read_current_rows(spark: SparkSession, table_name: str) -> DataFrame:
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def _exclude_stored_rows(load_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the multiset difference between a load and a table with the same columns, ignoring ``scored_at``."""
    digest = md5(
        to_json(struct(*[quote(name) for name in load_df.columns if name != SCORED_AT]))
    ).alias("_digest")
    hashed_df = checkpoint_dataframe(load_df.select("*", digest))
    matched_df = stored_df.toDF(*load_df.columns).join(
        hashed_df.select(KEY), KEY, "left_semi"
    )
    stored_counts_df = matched_df.groupBy(digest).agg(count("*").alias("_stored"))
    numbered_df = hashed_df.withColumn(
        "_copy", row_number().over(Window.partitionBy("_digest").orderBy(KEY))
    )
    missing_df = numbered_df.join(stored_counts_df, "_digest", "left").filter(
        "_copy > zeroifnull(_stored)"
    )
    return missing_df.selectExpr(*map(quote, load_df.columns))


def create_namespace(
    spark: SparkSession, table_name: str, location: str | None = None
) -> None:
    """Create the namespace of a table if it is missing."""
    namespace, _, _ = table_name.rpartition(".")
    if namespace:
        location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{location_clause}")


def register_parquet(
    spark: SparkSession,
    table_name: str,
    path: str,
    namespace_location: str | None = None,
) -> None:
    """Register existing Parquet files as an external table. This is idempotent and copies no data."""
    create_namespace(spark, table_name, namespace_location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} USING parquet LOCATION {_quote_literal(Folder(spark, path).uri())}"
    )
    spark.catalog.refreshTable(table_name)


class CatalogTable(FileTable):
    """A file-based table whose schema and date partitions are tracked in the catalog."""

    def __init__(
        self, spark: SparkSession, name: str, namespace_location: str | None = None
    ):
        super().__init__(spark)
        self.name = name
        self._namespace_location = namespace_location

    @cached_property
    def _description(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[0]
        )

    def folder(self) -> Folder:
        return Folder(self.spark, self._description["location"])

    def is_dated(self) -> bool:
        return SCORE_DATE in self._description.get("partition_columns", [])

    def create_if_missing(self, schema: SchemaDict) -> None:
        create_namespace(self.spark, self.name, self._namespace_location)
        partitioning = (
            f" PARTITIONED BY ({SCORE_DATE} date)" if SCORED_AT in schema else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(schema)}) USING {WIDE_FORMAT}{partitioning}"
        )
        provider = self._description.get("provider", "")
        partition_cols = self._description.get("partition_columns", [])
        if provider.lower() != WIDE_FORMAT or set(partition_cols) - {SCORE_DATE}:
            raise ValueError(
                f"{self.name} is stored in another way. Append to it as an ExistingTable."
            )

    def layout(self) -> SchemaDict:
        return {
            name: dtype
            for name, dtype in self.spark.table(self.name).dtypes
            if name != SCORE_DATE
        }

    def read(self) -> DataFrame:
        return _read_current_rows(self.spark, self.name)

    def _add_columns(self, schema: SchemaDict) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(schema)})")

    def _announce(self, days: list[date]) -> None:
        if partitions := " ".join(
            f"PARTITION ({SCORE_DATE} = '{day}')" for day in days
        ):
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")


class DatabaseTable(AppendTable):
    """An analytic database table with a ``load_id`` column, accessed through its Spark catalog plugin.

    These databases support appends but not rename-based commits. A load that may already be
    partially written (the first after startup, or a retry) is therefore compared with the rows
    stored under its load ID, and only the missing rows are appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        provider: str,
        properties: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self.name = name
        self._provider = provider
        self._properties = properties or {}
        self._last_load: str | None = None

    def create_if_missing(self, schema: SchemaDict) -> None:
        # Databases that sort a table by its key reject a nullable sort key.
        columns = {
            name: f"{dtype} NOT NULL" if name == KEY else dtype
            for name, dtype in schema.items()
        }
        props = ", ".join(
            f"{_quote_literal(name)} = {_quote_literal(value)}"
            for name, value in self._properties.items()
        )
        storage = f"USING {self._provider}" + (
            f" TBLPROPERTIES ({props})" if props else ""
        )
        create_namespace(self._spark, self.name)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(columns | {LOAD_ID: 'string'})}) {storage}"
        )

    def layout(self) -> SchemaDict:
        return {
            name: dtype
            for name, dtype in self._spark.table(self.name).dtypes
            if name != LOAD_ID
        }

    def read(self) -> DataFrame:
        return _read_current_rows(self._spark, self.name).drop(LOAD_ID)

    def _add_columns(self, schema: SchemaDict) -> None:
        self._spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(schema)})")

    def _store(self, df: DataFrame, load_id: str) -> None:
        if self._last_load in (None, load_id):
            stored_df = _read_current_rows(df.sparkSession, self.name).filter(
                col(LOAD_ID) == load_id
            )
            df = (
                df
                if stored_df.isEmpty()
                else _exclude_stored_rows(df, stored_df.drop(LOAD_ID))
            )
        self._last_load = load_id
        load_df = sort_partitions_by_key(df).withColumn(LOAD_ID, lit(load_id))
        load_df.write.saveAsTable(self.name, format=self._provider, mode="append")


class ExistingTable(AppendTable):
    """An externally owned prediction table in any catalog. It is only appended to, never created or altered.

    ``spellings`` maps riskloom column names to the table's column names. The table has no load ID
    column, so loads are tracked in the ``journal`` folder. Retrying an interrupted load appends only
    the missing rows; only in that case can a row be skipped as an exact duplicate of one from an
    earlier load.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        journal: str,
        spellings: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self.name = name
        self._journal = Folder(spark, journal)
        self._our_names = {
            target.lower(): source
            for source, target in {KEY: KEY, **(spellings or {})}.items()
        }

    def create_if_missing(self, schema: SchemaDict) -> None:
        if not self._spark.catalog.tableExists(self.name):
            raise LookupError(f"The table {self.name} does not exist.")

    def make_room(self, schema: SchemaDict, extras: SchemaDict | None = None) -> None:
        super().make_room(schema)

    def layout(self) -> SchemaDict:
        return {
            self._our_names.get(name.lower(), name): dtype
            for name, dtype in self._spark.table(self.name).dtypes
        }

    def read(self) -> DataFrame:
        return _read_current_rows(self._spark, self.name)

    def _add_columns(self, schema: SchemaDict) -> None:
        raise ValueError(f"The table {self.name} lacks the column {', '.join(schema)}.")

    def _store(self, df: DataFrame, load_id: str) -> None:
        start_marker = f"{load_id}.begun"
        done_marker = f"{load_id}.done"
        if self._journal.has(done_marker):
            return
        if self._journal.has(start_marker):
            df = _exclude_stored_rows(
                df, _read_current_rows(df.sparkSession, self.name)
            )
        else:
            self._journal.commit_json(start_marker, self.name)
        sort_partitions_by_key(df).write.insertInto(self.name)
        self._journal.rename(start_marker, done_marker)
