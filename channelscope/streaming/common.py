"""Pieces shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.utils import AnalysisException

from channelscope.schema import COLUMN_TYPES


def export_schema(kind: str) -> StructType:
    """Schema of an export kind's landing files, as the readers expect them."""
    from pyspark.sql.types import _parse_datatype_string

    return StructType([StructField(c, _parse_datatype_string(t), True) for c, t in COLUMN_TYPES[kind].items()])


# A micro-batch has fixed costs, so it takes all files that have arrived, up to this size.
BATCH_BYTES = 1 << 30


def read_landing(spark: SparkSession, landing_dir: str, kind: str, max_files_per_trigger: int | None = None, file_format: str = "parquet") -> DataFrame:
    """A stream of the export files of ``kind`` dropped into ``landing_dir``."""
    reader = spark.readStream.schema(export_schema(kind))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if file_format == "csv":
        reader = reader.option("header", True).option("multiLine", kind == "video_comments").option("escape", '"')
    return reader.format(file_format).load(landing_dir)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to partition ``batch=<id>``, replacing an earlier attempt."""
    (
        df.withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def latest_by_batch(spark: SparkSession, path: str, key: list[str], empty_schema: str) -> DataFrame:
    """For each key, the row of the latest batch in a batch-partitioned log."""
    try:
        log = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], empty_schema)
    w = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")


def _committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def advance_snapshot(
    spark: SparkSession, root: str, name: str, batch: DataFrame, batch_id: int, latest: Callable[[DataFrame], DataFrame], schema: str
) -> DataFrame:
    """Log one micro-batch and write the current rows as of it; return those rows.

    ``latest`` picks the current row of every key. The log ``<root>/<name>`` is the source of truth. The snapshot
    ``<root>/<name>_current/batch=<id>`` is picked from the previous batch's snapshot
    and this batch's rows, so a batch reads the current rows rather than the
    whole log. Without a finished previous snapshot it is rebuilt from the log.
    """
    log = f"{root}/{name}"
    write_batch(batch, log, batch_id)
    prev_path = f"{root}/{name}_current/batch={int(batch_id) - 1}"
    # Read back, the rows belong to the caller's session, where adaptive execution
    # merges small shuffle partitions; it is off in the session of a micro-batch.
    logged = spark.read.schema(f"{schema}, batch bigint").parquet(log)
    if int(batch_id) > 0 and _committed(spark, prev_path):
        rows = logged.where(F.col("batch") == int(batch_id)).drop("batch").unionByName(spark.read.schema(schema).parquet(prev_path))
    else:
        rows = logged.where(F.col("batch") <= int(batch_id)).drop("batch")
    path = f"{root}/{name}_current/batch={int(batch_id)}"
    latest(rows).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def current_rows(spark: SparkSession, root: str, name: str, latest: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """The current row of every key: the latest finished snapshot, else picked from the log."""
    logged = spark.read.schema(f"{schema}, batch bigint")
    try:
        log = logged.parquet(f"{root}/{name}")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    batch = log.agg(F.max("batch")).first()[0]
    path = f"{root}/{name}_current/batch={batch}"
    if batch is not None and _committed(spark, path):
        return spark.read.schema(schema).parquet(path)
    return latest(log.drop("batch"))
