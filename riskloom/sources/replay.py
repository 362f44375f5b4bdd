"""Replay stored rows to a stream in batches (deliveries), to reprocess history or test a restart."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date, width_bucket

from riskloom.runtime import make_unique_path, spread
from riskloom.sources.files import Folder
from riskloom.sources.topics import MESSAGE_FILE_OPTIONS


class Replay:
    """A copy of ``rows`` partitioned into numbered deliveries, which are moved to ``inbox`` one at a time.

    The copy is written once, in parallel on all cores. Publishing a delivery only renames its folder,
    so a running stream never sees a partial delivery on a file system with atomic renames.
    """

    def __init__(self, rows: DataFrame, delivery_no: Column):
        spark = rows.sparkSession
        self._folder = Folder(spark, make_unique_path(spark, "replay"))
        self.inbox = f"{self._folder.path}/inbox"
        options = MESSAGE_FILE_OPTIONS if "msg_value" in rows.columns else {}
        deliveries_df = spread(rows).withColumn("delivery", delivery_no)
        deliveries_df.write.options(**options).parquet(
            self._folder.path, partitionBy="delivery"
        )
        Folder(spark, self.inbox).create()

    def pending(self) -> list[int]:
        """Return the sorted numbers of the non-empty deliveries that have not been published yet."""
        return sorted(
            int(name.removeprefix("delivery="))
            for name in self._folder.names("delivery=*")
        )

    def deliver(self, delivery_no: int) -> None:
        """Publish a delivery to the inbox. This is a no-op for an empty delivery."""
        if self._folder.has(f"delivery={delivery_no}"):
            self._folder.rename(f"delivery={delivery_no}", f"inbox/{delivery_no}")

    def arrivals(self) -> Iterator[int]:
        """Lazily publish each pending delivery and yield its number."""
        for delivery_no in self.pending():
            self.deliver(delivery_no)
            yield delivery_no


def replay_by_offset(messages_df: DataFrame, num_deliveries: int) -> Replay:
    """Split archived messages into equal offset ranges, preserving arrival order within each partition."""
    min_offset, max_offset = messages_df.agg(
        F.min("msg_offset"), F.max("msg_offset")
    ).first()
    bounds = lit(float(min_offset or 0)), lit(float(max_offset or 0) + 1)
    return Replay(
        messages_df,
        coalesce(width_bucket("msg_offset", *bounds, num_deliveries), lit(1)),
    )


def replay_by_day(messages_df: DataFrame) -> Replay:
    """Split messages into one delivery per ``msg_time`` date."""
    return Replay(messages_df, unix_date(col("msg_time").cast("date")))
