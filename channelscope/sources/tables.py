"""Access to the channel's raw tables, as Parquet tables or CSV exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.schema import bind_columns, normalize_headers

# Marks a quoted empty field while reading CSV, so that "" (empty text) and an
# empty unquoted field (no value) stay apart.
_EMPTY_MARK = "\u0001\u0002"


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class ChannelTables:
    """The raw exports of one channel, one DataFrame per table."""

    video_totals: DataFrame
    audience_splits: DataFrame
    daily_performance: DataFrame
    video_comments: DataFrame
    export_files: DataFrame | None = None
    country_codes: DataFrame | None = None

    @classmethod
    def from_parquet_dir(cls, spark: SparkSession, tables_dir: str) -> ChannelTables:
        """Open ``<tables_dir>/<table>.parquet`` for every table; nothing is read yet."""

        def read(name: str) -> DataFrame:
            return spark.read.parquet(_table_path(tables_dir, name))

        return cls(
            video_totals=read("video_totals"),
            audience_splits=read("audience_splits"),
            daily_performance=read("daily_performance"),
            video_comments=read("video_comments"),
            export_files=read("export_files"),
            country_codes=read("country_codes"),
        )


    @classmethod
    def from_csv_exports(
        cls,
        spark: SparkSession,
        exports_dir: str,
        files: dict[str, str] | None = None,
        countries_path: str | None = None,
    ) -> ChannelTables:
        """Open the four CSV exports of a channel by their file names.

        ``files`` maps each export kind to a file name (or glob) inside
        ``exports_dir``; the defaults are the names the channel analytics
        export uses. A daily export without ``export_id`` and
        ``extracted_at`` columns is treated as a single file.
        """
        names = {**DEFAULT_EXPORT_FILES, **(files or {})}
        base = exports_dir.rstrip("/")

        def read(kind: str) -> DataFrame:
            return read_export_csv(spark, f"{base}/{names[kind]}", kind)

        countries = spark.read.parquet(countries_path) if countries_path else None
        return cls(
            video_totals=read("video_totals"),
            audience_splits=read("audience_splits"),
            daily_performance=read("daily_performance"),
            video_comments=read("video_comments"),
            country_codes=countries,
        )


# File names of the four CSV exports of a channel's analytics download.
DEFAULT_EXPORT_FILES = {
    "video_totals": "Aggregated_Metrics_By_Video.csv",
    "audience_splits": "Aggregated_Metrics_By_Country_And_Subscriber_Status.csv",
    "daily_performance": "Video_Performance_Over_Time.csv",
    "video_comments": "All_Comments_Final.csv",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a directory of Parquet tables."""
    return spark.read.parquet(_table_path(tables_dir, name))


def read_export_csv(
    spark: SparkSession,
    path: str,
    kind: str,
    multi_line: bool | None = None,
    extra_types: dict[str, str] | None = None,
) -> DataFrame:
    """Read CSV export files of ``kind`` with their raw header row.

    Headers are renamed by the kind's rules, then the known columns are bound
    by name and typed (see :func:`channelscope.schema.bind_columns`). Quoted
    fields may hold commas, doubled quotes and line breaks; text keeps its
    spaces exactly. Multi-line parsing cannot split a file across tasks, so it
    is on by default only for comments, whose text spans lines.
    """
    if multi_line is None:
        multi_line = kind == "video_comments"
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    renamed = normalize_headers(raw, kind)
    restored = renamed.select(
        *[F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in renamed.columns]
    )
    return bind_columns(restored, kind, extra_types)


def write_export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as CSV that :func:`read_export_csv` reads back unchanged.

    Empty text is written quoted and a missing value as an empty field;
    leading and trailing spaces are kept.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def scan_videos(spark: SparkSession, path: str) -> DataFrame:
    """The per-video totals export (CSV with raw headers), bound by name."""
    return read_export_csv(spark, path, "video_totals")


def scan_audience(spark: SparkSession, path: str) -> DataFrame:
    """The country and subscriber-status export (CSV with raw headers), bound by name."""
    return read_export_csv(spark, path, "audience_splits")


def scan_daily(spark: SparkSession, path: str) -> DataFrame:
    """The daily performance export (CSV with raw headers), bound by name."""
    return read_export_csv(spark, path, "daily_performance")


def scan_comments(spark: SparkSession, path: str) -> DataFrame:
    """The comment export (multi-line CSV with raw headers), bound by name."""
    return read_export_csv(spark, path, "video_comments")
