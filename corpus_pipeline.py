"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a table. All but the last
return the columns of ``documents``; ``run`` stores every stage's result and
reads it back for the next, so a failed run never repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.line_dedup import drop_repeated_lines
from skyledger.llm.line_quality import line_quality
from skyledger.llm.near_dedup import link_near_duplicates
from skyledger.llm.packing import packed_pieces
from skyledger.llm.personal_data import redact_documents
from skyledger.session import new_work_folder
from skyledger.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """The document columns, with column ``text`` replaced and its length brought up to date."""
    return (docs.withColumn("text", F.when(F.col("text").isNotNull(), F.col(text)))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops failing lines, and documents that the quality rules reject.

    The verdicts are stored before they are used: a filter on them directly
    would make Spark judge each document anew for every rule.
    """
    judged = new_work_folder(spark, "judged-documents")
    line_quality(docs).select("kept", "clean_text", *COLUMNS).withColumn(
        "text", F.when(F.col("text").isNotNull(), F.when(F.col("kept"), F.col("clean_text")))
    ).drop("clean_text").write.parquet(judged)
    return _with_text(spark.read.parquet(judged).where("kept"), "text")


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that an earlier document holds. Documents stay, even if no line is left."""
    return _with_text(drop_repeated_lines(docs.select(*COLUMNS)), "kept_text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Documents without an id cannot be named in a group, so they all stay as they are.
    """
    docs = docs.select(*COLUMNS)
    named = docs.where("doc_id IS NOT NULL")
    kept = link_near_duplicates(named).where("kept").select("doc_id")
    return named.join(kept, "doc_id", "left_semi").select(*COLUMNS).unionByName(docs.where("doc_id IS NULL"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind in brackets."""
    return redact_documents(docs.select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs all remaining texts into token sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_lines_seen_before),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed pieces."""
    docs, work = read_table(spark, folder, "documents"), new_work_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
