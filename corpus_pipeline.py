"""The corpus pipeline: documents in, clean and encoded documents out.

Quality rules, near-duplicate removal, benchmark decontamination, removal of
personal data, and encoding, in this order. Each stage works on all documents
that the one before kept; its result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import chunked_bpe, disclosure, edit_matching, minhash, quality
from cardwatch.llm.queries import tokenizer_file
from cardwatch.llm.tables import documents, stored
from cardwatch.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return minhash.drop_near_duplicates(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark item."""
    return edit_matching.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def sanitised_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data generalised."""
    return disclosure.sanitise(docs, stored(disclosure.mark(docs), "marked"))


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return chunked_bpe.encode_documents(docs, tokenizer_file())


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("personal_data", sanitised_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's result."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
