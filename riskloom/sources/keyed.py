"""A Parquet table with one row per key, updated by atomic merges."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.sql import to_ddl
from riskloom.schema import KEY, SchemaDict
from riskloom.sources.files import Folder, SubfolderManager, VersionLog
from riskloom.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class Bucketing:
    """Bucketing and version retention settings for a keyed table.

    ``neighbourhood`` is an integer SQL expression over the key that groups rows which tend to be
    updated together. Payment IDs increase over time, so the default groups ranges of 1024 IDs. A merge
    rewrites about ``1 / buckets`` of the table for each group that it updates. Both settings are
    fixed when the table is created.

    A writer deletes its own files ``versions_kept`` merges after they are superseded.
    """

    neighbourhood: str = f"{KEY} DIV 1024"
    buckets: int = 4096
    versions_kept: int = 100


class KeyedTable:
    """A bucketed table in which a merge rewrites only the affected buckets.

    New files go to a new folder and become visible only once the bucket manifest is committed, so
    readers and interrupted merges always see a consistent snapshot. The key is the schema's first column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: SchemaDict,
        bucketing: Bucketing = Bucketing(),
    ):
        self._spark = spark
        self._path = path
        self._layout = schema
        self._bucketing = bucketing
        self._versions = VersionLog(spark, f"{path}/versions")
        self._own_merges = SubfolderManager(spark, f"{path}/data")
        self._replaced: deque[dict[str, str]] = deque()

    @cached_property
    def _bucket(self) -> Column:
        bucket_sql = f"pmod({self._bucketing.neighbourhood}, {self._bucketing.buckets})"
        return expr(
            Folder(self._spark, self._path).remember(
                "bucketing.json", lambda: bucket_sql
            )
        ).alias("bucket")

    def create_if_missing(self) -> None:
        version, _ = self._versions.latest()
        if not version:
            self._versions.commit(1, {})

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        _, buckets = self._versions.latest()
        return self._read_buckets(buckets or {})

    def superseded_folders(self) -> list[str]:
        """List the bucket folders referenced only by older versions, such as those left by previous writers.

        Age alone does not make a folder stale: a bucket that is never updated stays current indefinitely.
        """
        latest, current = self._versions.latest()
        previous = {
            folder
            for version in range(1, latest)
            for folder in self._folders(self._versions.record(version))
        }
        unused = previous - set(self._folders(current or {}))
        return sorted(
            folder for folder in unused if Folder(self._spark, folder).exists()
        )

    def _folders(self, buckets: dict[str, str]) -> list[str]:
        return [
            f"{self._path}/data/{merge_id}/{bucket}"
            for bucket, merge_id in buckets.items()
        ]

    def _read_buckets(self, buckets: dict[str, str]) -> DataFrame:
        if not buckets:
            return create_small_dataframe(self._spark, [], to_ddl(self._layout))
        return self._spark.read.schema(to_ddl(self._layout)).parquet(
            *self._folders(buckets)
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_func: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the affected buckets with ``merge_func(existing_df, updates_df)``.

        ``updates_df`` is evaluated twice, so materialize or cache it if it is expensive to compute.
        """
        affected_buckets = {
            f"bucket={row.bucket}"
            for row in updates_df.select(self._bucket).distinct().collect()
        }
        if not affected_buckets:
            return
        version, buckets = self._versions.latest()
        buckets = buckets or {}
        replaced_buckets = {
            bucket: buckets.pop(bucket) for bucket in affected_buckets & set(buckets)
        }
        merged_df = merge_func(self._read_buckets(replaced_buckets), updates_df).select(
            *self._layout, self._bucket
        )

        merge_id = self._own_merges.new_name()
        folder = Folder(self._spark, f"{self._path}/data/{merge_id}")
        sorted_df = merged_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", next(iter(self._layout))
        )
        sorted_df.write.parquet(folder.path, partitionBy="bucket")
        self._versions.commit(
            version + 1, buckets | dict.fromkeys(folder.names("bucket=*"), merge_id)
        )

        self._replaced.append(replaced_buckets)
        if len(self._replaced) > self._bucketing.versions_kept:
            for bucket, old_merge_id in self._replaced.popleft().items():
                self._own_merges.remove_if_own(old_merge_id, bucket)
