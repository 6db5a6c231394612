"""The corpus operators as jobs over a folder of tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm.common import id_remainder, labelled_sample
from channelscope.llm.decontamination import benchmark_overlap
from channelscope.llm.html_text import main_text
from channelscope.llm.near_duplicates import near_duplicates
from channelscope.llm.mixing import repetitions
from channelscope.llm.neighbours import nearest_neighbours
from channelscope.llm.ngram_model import score_documents
from channelscope.llm.quality import fit_quality, quality_score
from channelscope.llm.repeated_spans import repeated_spans
from channelscope.llm.sentencepiece_bpe import PieceModel, round_trip
from channelscope.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from channelscope.llm.warc import read_pages, write_pages
from channelscope.sources.tables import read_table

# Labelled rows a classifier is fitted on, at most.
SAMPLE_ROWS = 10_000


# Vocabulary of the token counts, in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"


def article_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every web page in compressed archives and list the records read back from them."""
    return read_pages(write_pages(read_table(spark, tables_dir, "pages")), with_payload=False).drop("url", "payload")


def piece_model() -> PieceModel:
    return PieceModel.from_file(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", round_trip(piece_model(), F.col("text")).alias("r")).select("doc_id", "r.*")


def _scored(documents: DataFrame, held_out: object, score: object) -> DataFrame:
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def fitted_toxicity(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The toxicity model learned from four fifths of the labelled documents."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return fit_toxicity(labelled_sample(documents, labels, "toxic", id_remainder("doc_id", 5) != 0, SAMPLE_ROWS))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks the fifth that no label was learned from."""
    model = fitted_toxicity(spark, tables_dir)
    documents = read_table(spark, tables_dir, "documents")
    return _scored(documents, id_remainder("doc_id", 5) == 0, toxicity_score(model, F.col("text")))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks the third that no label was learned from."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    sample = labelled_sample(documents, labels, "quality", id_remainder("doc_id", 3) != 1, SAMPLE_ROWS)
    return _scored(documents, id_remainder("doc_id", 3) == 1, quality_score(fit_quality(sample), F.col("text")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, by its runs of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), n_words=4, percent=80)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten words that a benchmark item has too."""
    documents, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return benchmark_overlap(documents, benchmark, length=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document lie in passages of 100 bytes that occur earlier, and a digest of the rest."""
    return repeated_spans(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0, k=5)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them; ``held_out`` marks the others."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = id_remainder("doc_id", 7) == 2
    return score_documents(documents, ~held_out).withColumn("held_out", held_out)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix that weighs its sources 5, 2 and 1 in turn."""
    return repetitions(read_table(spark, tables_dir, "documents")).select(
        "document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
