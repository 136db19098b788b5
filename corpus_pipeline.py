"""Preparing a training corpus: quality, near copies, benchmark leaks, source mix and token files.

Each stage takes ``(spark, docs, data_dir)`` and returns a table; every stage but the last returns
the columns of ``docs``. Stages are written out and read again, so each starts from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontamination import clean_documents
from orderlake.llm.graph import written
from orderlake.llm.mixing import mix_sources
from orderlake.llm.near_duplicates import distinct_documents
from orderlake.llm.quality import THRESHOLD, quality_model, quality_score
from orderlake.llm.token_files import token_files
from orderlake.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(quality_score(spark, quality_model(spark, data_dir), F.col("text")) >= THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 % or more."""
    return distinct_documents(docs, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which a benchmark item occurs, edits included."""
    return clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the mix and write it as checksummed blocks of compressed token ids."""
    return token_files(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the last one's table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus")
    return docs
