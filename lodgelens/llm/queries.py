"""Corpus queries over a data folder: each applies one operator to a whole table.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as
Parquet.  Tokenizer files are read from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import (
    chat_format,
    fill_middle,
    host_rules,
    line_dedup,
    mixing,
    near_text,
    near_vectors,
    piece_codec,
    prefix_trie,
    shuffle_shards,
    site_quality,
    token_counts,
    url_filter,
)

#: The list that decides most URLs: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_count(text: str = "text") -> F.Column:
    """Runs of anything but ASCII white space; none in NULL."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether it and its source pass the quality rules."""
    judged = host_rules.apply_quality_rules(_table(spark, folder, "documents"))
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rate", "host_rejected")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document, by five-word shingles at similarity 0.75."""
    return near_text.group_near_duplicates(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding among those of its label, at cosine 0.98."""
    return near_vectors.group_near_vectors(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def random_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in 16 randomly ordered shards of equal row counts, with size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_shards.shuffle_into_shards(_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    mixed, sources = mixing.mix_sources(_table(spark, folder, "documents"), word_count(), F.array("source"))
    own = F.get("sources", F.lit(0))
    return mixed.join(F.broadcast(sources), own.eqNullSafe(F.col("source")), "left").select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its loss text as the formatted text gives them back."""
    messages = conversations.withColumn("_parts", chat_format.text_part(F.col("text")))
    read = chat_format.read_back(chat_format.format_conversations(messages, "conv_id", "turn", "role", "_parts"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"), "formatted_chars")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each whole document, and whether decoding them gives the text back."""
    return encoded_pieces(_table(spark, folder, "documents"))


def encoded_pieces(docs: DataFrame) -> DataFrame:
    """Ids of the documents' texts, decoded again as a check."""
    encoded = piece_codec.encode_and_verify(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(F.col("id").alias("doc_id"), F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "exact")


def byte_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-pair tokens of each document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of each page's URL, by rule or by its words."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, given its style, source and language."""
    return site_quality.classify_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels")).withColumnRenamed("id", "doc_id")


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of each document, with digests of the output and of the text rebuilt from it."""
    cut = fill_middle.fill_in_middle(_table(spark, folder, "documents"))
    back = fill_middle.restored(F.col("output"), F.col("form"))
    return cut.select(
        F.col("id").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because an earlier one has them, with a digest of what stays."""
    docs = _table(spark, folder, "documents")
    kept = line_dedup.drop_shared_lines(docs, line_dedup.shared_line_bitmaps(docs))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def conversation_prefixes(conversations: DataFrame) -> DataFrame:
    """Shared beginnings of conversations ``(conv_id, turns)``, with what reading them once saves."""
    return prefix_trie.with_ends_digest(*prefix_trie.prefix_trie(conversations)).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"), "ends_sha256")
