"""The operators applied to the tables of a folder.

Each function takes a session and the folder of the tables and returns one row
per document (per pair for the searches). Tokenizer files come from the folder
named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (alignment, chunked_bpe, disclosure, edit_matching, language, merkle, minhash, packing,
                           quality, shards, token_files, toxicity)
from cardwatch.llm.tables import documents, stored
from cardwatch.session import fresh_dir
from cardwatch.sources.tables import read_table

SHARDS = 24
TOXIC_FROM = 0.3


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A public tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(of: int) -> Column:
    """A document's fold out of ``of``, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of))


def in_sample(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` of the rows, or all if there are fewer, chosen by ``doc_id``."""
    total = max(1, rows.count())
    bound = min(1 << 32, -(-limit * (1 << 32) // total))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < bound)


def in_sample_of_each(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows with each ``key``, or all if there are fewer, chosen by ``doc_id``.

    For keys with few values, such as languages: their counts go to every task, so no text is shuffled before
    the choice.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / (1 << 32)
    return rows.join(F.broadcast(counts), key).where(share * F.col("_rows") < limit).select(*rows.columns)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    return (shards.shard_documents(documents(spark, folder), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded to token files and read back from them."""
    out = fresh_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), out, tokenizer_file())
    return token_files.read_token_files(spark, out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the documents is never learned from."""
    docs = documents(spark, folder)
    how = toxicity.Learning()
    labels = (read_table(spark, folder, "labels").where("doc_id is not null and toxic is not null")
              .where(fold(4) != 2).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    sample = in_sample(labels, how.sample_documents)
    model = toxicity.learn(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), how)
    return (toxicity.score(docs, model)
            .select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the documents is never learned from."""
    docs = documents(spark, folder)
    pieces = tokenizer_file("piece_bpe_32k.model")
    known = docs.select("doc_id", "lang", "text").where("doc_id is not null and lang is not null").where(fold(3) != 1)
    model = language.learn(in_sample_of_each(known, "lang", language.SAMPLE_DOCUMENTS), pieces)
    return (language.identify(docs, model, pieces)
            .select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and disclosing terms in every document, as counts, a digest and spans."""
    docs = documents(spark, folder)
    return (disclosure.find_personal_data(docs, stored(disclosure.mark(docs), "marked"))
            .select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                    F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return chunked_bpe.round_trips(documents(spark, folder), tokenizer_file())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_counts(documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return minhash.near_duplicates(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, small edits included."""
    return edit_matching.find_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document proved against the manifest of all; in a fifth of them, capital letters were lost on the way."""
    docs = documents(spark, folder)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(fold(5) == 0, lowered).otherwise(F.col("text"))
    digest = lambda text: merkle.leaf_digest([*map(F.col, ("doc_id", "source", "lang", "n_chars")), text])
    return merkle.prove(docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"),
                                    digest(tampered).alias("claimed")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences of 1,024 tokens as can be found."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file())


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document."""
    return alignment.align_documents(documents(spark, folder), tokenizer_file(),
                                     tokenizer_file("piece_bpe_32k.model"))[0]
