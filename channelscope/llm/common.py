"""Pieces the corpus operators share: shared storage, label samples, calibration."""

from __future__ import annotations

import ctypes
import functools
import inspect
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.session import shared_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the storage that all executors share."""
    return f"{shared_root(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage once and read it back, so that later steps never recompute it."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, column: str, purpose: str) -> str:
    """Write ``df`` to a new shared folder, with a folder in it for each value of ``column``.

    The shuffle files that this takes are removed at its end, not when the session happens to forget them.
    """
    conf, path = df.sparkSession.conf, new_folder(df.sparkSession, purpose)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, None)
    conf.set(setting, "true")
    try:
        df.write.partitionBy(column).option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            conf.unset(setting)
        else:
            conf.set(setting, before)
    return path


def release_memory() -> None:
    """Give freed memory back to the machine; a Python worker outlives its task and would keep it."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library keeps freed memory until it is told to give it back.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def tidy(work: Callable) -> Callable:
    """``work`` on a group of rows, after which the memory it needed is given back."""

    @functools.wraps(work)
    def run(*group: object) -> object:
        result = work(*group)
        release_memory()
        return result

    # Spark tells by the parameters whether a function takes the group's key.
    run.__signature__ = inspect.signature(work)
    return run


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place from 0 of each row in its group ``tree`` by ``order``, and ``width``, the group's number of rows.

    Rows are spread by range, so a large group covers many tasks; each task's rows
    are numbered on from the rows that the tasks before it hold.
    """
    keys = ["tree", *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, "order").withColumn("task", F.shiftright("place", 33))
    blocks = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("size").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(
        F.col("tree").alias("_tree"),
        F.col("task").alias("_task"),
        (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(tree).alias("width"),
    )
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("task") == F.col("_task"))
    return placed.join(blocks, same).select(*rows.columns, (F.col("place") + F.col("shift")).alias("at"), "width")


def id_remainder(id_column: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a stable way to split rows."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, fold: Column, max_rows: int
) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``max_rows`` labelled documents at most.

    ``fold`` says of a row of ``labels`` whether it may be used. With more
    rows than ``max_rows`` an even share is taken by a hash of the id, so the
    sample does not depend on how the tables are partitioned. Only the
    sampled ids, bounded by ``max_rows``, are broadcast.
    """
    usable = labels.where(fold & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    share = min(1.0, max_rows / max(1, usable.count()))
    buckets = 1 << 30
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)) < int(buckets * share))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Slope and intercept of ``P(y=1) = 1 / (1 + exp(-(slope * x + intercept)))``.

    Newton steps with a small ridge, so separable or constant inputs give finite values.
    """
    if len(x) == 0:
        return 0.0, 0.0
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(2)
    ridge = np.diag([1e-3, 1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + ridge, a.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
