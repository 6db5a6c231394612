"""The current daily table, kept as an append-only log of applied batches.

Each applied batch (one export file, or one micro-batch of a stream) is
parsed, de-duplicated within itself and written to its own partition
``batch=<id>`` of the log, quarantined rows included. Writing a batch again
overwrites only its own partition, so re-applying a batch after a failure
leaves the log as if it had been applied once. Because a video-day always
resolves to the row of the latest extracted file, the current table is the
latest row per key over the whole log, whatever order the batches arrived
in; :meth:`DailyStore.compact` materialises it as a plain Parquet table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from channelscope.functions import parse_daily_date
from channelscope.schema import COLUMN_TYPES, bind_columns
from channelscope.sources.daily import DAILY_KEY, latest_per_key

_DAILY = tuple(COLUMN_TYPES["daily_performance"])

# Export files merged in one pass over the daily table, and passes at most; with more files, a pass takes more of them.
FILES_AT_ONCE = 500
MOST_PASSES = 8


class DailyStore:
    """Daily rows applied batch by batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/log"
        self.ledger_path = f"{self.root}/applied_files"
        self.current_path = f"{self.root}/current"

    def apply(self, raw_rows: DataFrame, batch_id: int) -> None:
        """Parse, de-duplicate and log one batch of raw daily rows under ``batch_id``."""
        kept, quarantined = _parsed(raw_rows)
        self._write(latest_per_key(kept).withColumn("batch", F.lit(int(batch_id))), quarantined.withColumn("batch", F.lit(int(batch_id))))

    def apply_files(self, raw_rows: DataFrame) -> None:
        """Apply many export files in one job, each as a batch of its own under its ``export_id``.

        Rows are dealt out in order of their file, so a task writes few partitions and a large file is shared by several tasks.
        """
        kept, quarantined = (rows.withColumn("batch", F.col("export_id")) for rows in _parsed(raw_rows))
        kept = latest_per_key(kept.repartitionByRange("batch", *DAILY_KEY), ("batch", *DAILY_KEY))
        self._write(kept, quarantined.repartitionByRange("batch", "external_video_id"))

    def _write(self, kept: DataFrame, quarantined: DataFrame) -> None:
        rows = kept.withColumns({"raw_date": F.lit(None).cast("string"), "quarantined": F.lit(False)})
        _replace_partitions(rows.unionByName(quarantined.withColumn("quarantined", F.lit(True))), "batch", self.log_path)

    def record_files(self, files: DataFrame) -> None:
        """Note that the export files with this ``export_id`` and ``content`` have been applied, so later runs skip them."""
        _replace_partitions(files.select("export_id", F.col("export_id").alias("file"), "content"), "export_id", self.ledger_path)

    def applied_files(self) -> DataFrame:
        """The export files applied so far: ``export_id`` and the digest of their ``content``."""
        try:
            return self.spark.read.parquet(self.ledger_path).select(F.col("file").alias("export_id"), "content")
        except AnalysisException:
            return self.spark.createDataFrame([], "export_id bigint, content string")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return None

    def current(self, exports: DataFrame | None = None) -> DataFrame:
        """One row per (video, day): the latest extracted row over every applied batch.

        With ``exports`` (a column ``export_id``), over the batches of those files only.
        """
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], _empty_schema())
        kept = log.where(~F.col("quarantined")).select(*_DAILY)
        if exports is not None:
            kept = kept.join(exports.select("export_id"), "export_id", "left_semi").select(*_DAILY)
        return latest_per_key(kept)

    def quarantine(self) -> DataFrame:
        """Every quarantined source row of every applied batch, repeats included."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], "export_id bigint, external_video_id string, video_title string, raw_date string, views bigint")
        return log.where(F.col("quarantined")).select("export_id", "external_video_id", "video_title", "raw_date", "views")

    def compact(self, exports: DataFrame | None = None) -> DataFrame:
        """Write the current table to ``<root>/current`` (replacing it) and return it."""
        self.current(exports).write.mode("overwrite").parquet(self.current_path)
        return self.spark.read.parquet(self.current_path)


def _parsed(raw_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw daily rows with a readable date, and those without, which keep its text as ``raw_date``."""
    rows = bind_columns(raw_rows, "daily_performance")
    parsed_date = parse_daily_date("date")
    typed = rows.select(*[parsed_date.alias(c) if c == "date" else F.col(c) for c in _DAILY], F.col("date").alias("raw_date"))
    return typed.where(F.col("date").isNotNull()).drop("raw_date"), typed.where(F.col("date").isNull())


def _replace_partitions(rows: DataFrame, column: str, path: str) -> None:
    """Write ``rows`` partitioned by ``column``, replacing the partitions they fall in and no others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def _empty_schema() -> str:
    types = dict(COLUMN_TYPES["daily_performance"])
    types["date"] = "date"
    return ", ".join(f"{c} {t}" for c, t in types.items())


def merge_export_files(spark: SparkSession, daily_performance: DataFrame, root: str) -> DataFrame:
    """Merge the daily export files, in extraction order, into the store.

    Every file is a batch of its own. Consecutive files are written and recorded together, so the number of
    passes over the table stays small however many files there are. A file recorded with the same content is
    skipped, so a rerun is a no-op and a run stopped part-way resumes at the first unrecorded files; a file that has
    changed since is applied again, and one that is gone no longer counts. The list of
    files (one row per export file) is the only thing collected to the driver.
    """
    store = DailyStore(spark, root)
    row = F.xxhash64(*[F.col(c) for c in daily_performance.columns]).cast("decimal(38,0)")
    exports = daily_performance.groupBy("export_id").agg(
        F.max("extracted_at").alias("extracted_at"), F.concat_ws(":", F.count(F.lit(1)), F.sum(row)).alias("content")
    )
    files = (
        exports.join(store.applied_files(), ["export_id", "content"], "left_anti")
        .orderBy("extracted_at", "export_id")
        .collect()
    )
    step = max(FILES_AT_ONCE, math.ceil(len(files) / MOST_PASSES))
    for i in range(0, len(files), step):
        some = spark.createDataFrame([(f["export_id"], f["content"]) for f in files[i : i + step]], "export_id bigint, content string")
        store.apply_files(daily_performance.join(F.broadcast(some.select("export_id")), "export_id", "left_semi"))
        store.record_files(some)
    return store.compact(exports)
