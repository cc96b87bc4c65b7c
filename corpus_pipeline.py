"""From raw documents to packed training sequences.

Each stage takes what the one before kept, applies its decisions and hands on
documents; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.llm.common import tokenizer_file, with_row_numbers, written
from longshot.llm.identifiers import redact
from longshot.llm.near_duplicates import near_duplicates
from longshot.llm.packing import pack
from longshot.llm.quality import fit_quality, quality_score
from longshot.sources.tables import read_table

LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and empty texts are scored like any other.
    """
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(quality_score(model)("text") >= LEAST_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies: that with the smallest id.

    Rows are told apart by their place in the table, as ids may be repeated or
    null. Null and empty texts are no copies of anything and stay.
    """
    rows = with_row_numbers(docs)
    groups = written(near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(
        F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row")
    copies = written(groups.select("row").join(kept, "row", "left_anti"), "copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def hide_identifiers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind. A null text
    stays null."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of sequences of 4096 tokens that mix all sources. A null or empty
    text is one token, the end of its document."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("identifiers", hide_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and reread."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
