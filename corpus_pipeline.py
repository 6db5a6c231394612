"""From raw documents to token ids: the steps that prepare a training corpus.

Toxic documents go, one of each group of near-duplicates stays, passages that
repeat are cut to their first occurrence, documents that contain benchmark
passages go, and the rest is encoded. Every stage takes the documents that
the one before it wrote; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm.common import new_folder
from channelscope.llm.decontamination import benchmark_overlap
from channelscope.llm.near_duplicates import near_duplicates
from channelscope.llm.queries import fitted_toxicity, piece_model
from channelscope.llm.repeated_spans import repeated_spans, whole_characters
from channelscope.llm.sentencepiece_bpe import tokenised
from channelscope.llm.toxicity import toxicity_score
from channelscope.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    score = toxicity_score(fitted_toxicity(spark, tables_dir), F.col("text"))
    return docs.select(*COLUMNS, score.alias("score")).where("score < 0.5").drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    kept = near_duplicates(docs, n_words=5, percent=80).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.select(*COLUMNS).join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the bytes of passages that occur earlier; characters cut in half go too."""
    left = repeated_spans(docs, carry=("lang", "source"))
    return left.withColumn("text", whole_characters(F.col("kept"))).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage of ten words with the benchmark."""
    overlap = benchmark_overlap(docs, read_table(spark, tables_dir, "benchmark"), length=10)
    hit = overlap.where("n_hit > 0").select("doc_id").distinct()
    return docs.select(*COLUMNS).join(hit, "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    encoded = docs.select("doc_id", "lang", "source", tokenised(piece_model(), F.col("text")).alias("t"))
    return encoded.select("doc_id", "lang", "source", "t.ids", "t.text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to shared storage and read by the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
