"""Prepare the documents of a folder for training a language model.

Documents without a clear language and toxic ones go, one document of each group of
near-duplicates stays, passages that an earlier document holds are cut out, and what is
left is packed into training sequences.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.jobs import learned_languages, learned_toxicity
from sparkrec.llm.language import identify_language
from sparkrec.llm.packing import document_pieces, pack
from sparkrec.llm.simhash import simhash_groups
from sparkrec.llm.substring_dedup import remove_repeated_strings
from sparkrec.llm.toxicity import score_toxicity
from sparkrec.session import work_path, write_table
from sparkrec.sources.tables import load_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters or between two languages go."""
    return identify_language(docs, learned_languages(docs)).where("accepted").select(docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below 0.5 by the toxicity grammar."""
    model = learned_toxicity(docs, load_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("score < 0.5").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    An id names one document: of several rows with the same id one stays, as later stages
    tell documents apart by it.  Rows without an id are compared only among themselves, and
    one of each fingerprint stays."""
    row = F.xxhash64("doc_id", "text")
    groups = simhash_groups(docs.select("doc_id", "text", row.alias("row")))
    first = (groups.where("doc_id is null or doc_id = component_id")
                   .groupBy("doc_id", F.when(F.col("doc_id").isNull(), F.col("fingerprint"))).agg(F.min("row").alias("row")))
    return (docs.withColumn("row", row).join(first.select("row"), "row", "left_semi")
                .dropDuplicates(["doc_id", "row"]).select(docs.columns))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 50-byte strings of earlier ones; characters cut in half go too.
    A document of which nothing is left stays, with an empty text."""
    cut = remove_repeated_strings(docs.withColumn("whole", F.col("text")), whole_chars=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("whole"))
    return (cut.withColumn("text", text).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
               .select(docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 4096 tokens."""
    return pack(document_pieces(docs, with_tokens=False))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's table is kept in the checkpoint folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), work_path(spark, name.replace(" ", "-")))
    return docs
