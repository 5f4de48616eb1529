"""The operators applied to the tables of a folder.

Vocabulary files are found in the folder that ``TOKENIZER_DIR`` names, unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import bpe, mixing, quality_model, quality_rules, sharding, simhash, sketches, suffix_dedup, token_counts, token_files
from visitflow.llm.neighbours import nearest
from visitflow.llm.phrases import collocations
from visitflow.llm.prefix_trie import ordered_turns, prefix_trie, with_shared_openings
from visitflow.llm.storage import stored
from visitflow.session import work_dir
from visitflow.sources.tables import read_table


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, and the verdicts of two policies."""
    ledger = stored(quality_rules.rule_ledger(read_table(spark, tables_dir, "documents")), "quality_ledger")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("standard-1").alias("kept"),
        "n_lines", "failed_rules",
    )


def packed_token_ids(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents to packed files and read them back: place, length, checksum."""
    out = work_dir(spark, "token_files")
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, out, vocabulary("word_bpe_49k.json", folder), end_id=2)
    return token_files.read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among 24, and among 25."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    cut = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy with its last third replaced."""
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return sketches.edited_likeness(read_table(spark, tables_dir, "documents"), parts)


def tokenizer_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    return bpe.round_trip(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken", folder))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.taken_words(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_model.score_documents(docs, quality_model.train(docs, read_table(spark, tables_dir, "labels")))


def document_token_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json", folder))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def fixed_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(read_table(spark, tables_dir, "documents"))


def conversation_beginnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each begun with turns of the first one of its hundred."""
    return prefix_trie(with_shared_openings(ordered_turns(read_table(spark, tables_dir, "conversations"))))
