"""Corpus jobs over a folder of Parquet tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import (bpe, collocations, decontamination, filter_audit, licenses, packing, page_text, passages,
                           quality_rules, quality_votes, repeats, simhash, toxicity)
from tallyflow.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item."""
    return decontamination.leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from labelled ones."""
    return quality_votes.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document holds too, also with small edits."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences every document states."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from labelled ones."""
    return toxicity.toxic_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def tokenizer(path: str | None = None) -> str:
    """The definition of a byte-level BPE tokenizer; by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text they decode to."""
    return bpe.encode_documents(read_table(spark, folder, "documents"), tokenizer()).drop("ids")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(read_table(spark, folder, "pages"))


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once, also as ``text``.

    A removed string may begin or end within a letter; what remains of that letter shows as U+FFFD.
    """
    left = repeats.drop_repeats(read_table(spark, folder, "documents"))
    return left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in full training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer()).drop("ids")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
