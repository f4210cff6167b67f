"""The corpus jobs with their production settings: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerml.llm import (
    bpe, language, line_quality, lines, mixing, neighbours, page_text, repeats, simhash, toxicity, vectors,
)
from ledgerml.sources.tables import read_table

TOXIC_FROM = 0.3


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its 200-byte strings that occur elsewhere too."""
    return repeats.remove_repeated_bytes(read_table(spark, data_dir, "documents"), 200).drop("kept")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(4, 2)
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article on each web page, without the site's template."""
    return page_text.extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix_sources(docs, "size").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ by three bits at most from one to the next."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_distance=3)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is worth keeping."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = line_quality.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return line_quality.judge_quality(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "content_share")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of those whose language is known."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _in_fold(3, 1)
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are all but equal in direction."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.98)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings nearest to every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of their decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, vocabulary_file(), keep_ids=False).drop("text")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without runs of three lines that came up before, in it or in another one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed_lines", "text")
