"""Streaming ingest of daily export files into the current daily table.

Each micro-batch is applied to a :class:`~channelscope.operators.store.DailyStore`
under its batch id. The stream's checkpoint records which files each batch
read, and a replayed batch overwrites its own partition of the store's log,
so a restart neither loses nor doubles rows. Late rows and restatements need
no special handling: the current table resolves every video-day to the row
of the latest extracted file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from channelscope.operators.store import DailyStore
from channelscope.streaming.common import read_landing


def start_daily_stream(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying the daily files in ``landing_dir`` to the store at ``store_root``."""
    store = DailyStore(spark, store_root)
    stream = read_landing(spark, landing_dir, "daily_performance", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_daily_stream(spark: SparkSession, landing_dir: str, store_root: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every file now in ``landing_dir``, then return the compacted current table."""
    query = start_daily_stream(spark, landing_dir, store_root, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    return DailyStore(spark, store_root).compact()
