"""Ready-made jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.chat_format import render_conversations
from sparkrec.llm.language import identify_language, language_samples
from sparkrec.llm.packing import document_pieces, pack
from sparkrec.llm.page_text import extract_text
from sparkrec.llm.piece_codec import decode_pieces, encode_pieces
from sparkrec.llm.quality import fit_quality, score_quality
from sparkrec.llm.simhash import simhash_groups
from sparkrec.llm.substring_dedup import remove_repeated_strings
from sparkrec.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from sparkrec.llm.vector_dedup import link_near_vectors
from sparkrec.llm.vector_search import nearest_vectors
from sparkrec.llm.whitening import whiten_vectors
from sparkrec.sources.tables import load_table


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes lost to 50-byte strings of earlier documents, and a digest of the rest."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their place in training sequences of 4096 tokens."""
    docs = load_table(spark, data_dir, "documents")
    return pack(document_pieces(docs, with_tokens=False))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document it is a near-duplicate of."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash_groups(docs)


def _remainder(divisor: int):
    """crc32 of the document id as text, modulo ``divisor``: a fixed split into parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def learned_languages(docs: DataFrame) -> dict[str, bytes]:
    """Language samples from three quarters of the documents with a known language."""
    return language_samples(docs.where(_remainder(4) != 2))


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A toxicity model from four fifths of the labelled documents."""
    return fit_toxicity(docs, labels.where(_remainder(5) != 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return identify_language(docs.drop("lang"), learned_languages(docs)).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learned_toxicity(docs, load_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links to vectors of its label with a cosine of at least 0.98."""
    return link_near_vectors(load_table(spark, data_dir, "embeddings"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = load_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars", "n_shared")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that is not a snapshot of a longer one, as chat text."""
    return render_conversations(load_table(spark, data_dir, "conversations"))


def document_pieces_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as vocabulary pieces: how many, a digest, and whether decoding gives the text back."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    both = decode_pieces(encode_pieces(docs))
    return both.select("doc_id", F.size("pieces").alias("n_pieces"), F.xxhash64("pieces").alias("pieces_hash"),
                       (F.xxhash64("decoded") == F.col("text_hash")).alias("restored"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones; good from 0.7 on."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, load_table(spark, data_dir, "labels").where(_remainder(4) != 2))
    return score_quality(docs, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every vector, one row each."""
    white = whiten_vectors(load_table(spark, data_dir, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return white.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
