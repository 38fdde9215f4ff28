"""Corpus jobs: functions ``(spark, tables_dir)`` that apply an operator to a whole table."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.llm import (
    byte_bpe,
    decontamination,
    divergence,
    exact_copies,
    manifest,
    near_copies,
    page_text,
    repeated_passages,
    sharding,
    token_files,
    toxicity,
    tree_bpe,
    warc,
)
from txsentry.runtime import run_folder
from txsentry.sources.tables import read_table

SHARDS = 8
CAPTURE_DATE = "2025-03-31T00:00:00Z"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back, and report each document's place in them."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_positions(spark, path)


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learnt without the labels of the held-out quarter."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scorer = toxicity.fit_scorer(docs, labels.filter(~toxicity.is_held_out(F.col("doc_id"))))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), scorer, name="score")
    return scored.select(
        "doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts, and the one that stays."""
    return exact_copies.exact_copy_groups(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_documents(docs, path).select("doc_id", "token_ids")
    decoded = byte_bpe.decode_documents(encoded, path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    cut = repeated_passages.drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds an item of the benchmark, with the item."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.benchmark_leaks(docs, benchmark).drop("text_hash")


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies, and the one that stays."""
    return near_copies.near_copy_groups(read_table(spark, tables_dir, "documents"))


def main_texts_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's main text and its length in characters."""
    texts = page_text.extract_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read the archives back, and report each page's record."""
    path = run_folder(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path, CAPTURE_DATE)
    return warc.read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard, its slot in the shard, and its shard after one more is appended."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def divergences_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabulary of each source is from the others of its language, and the words that set it apart."""
    return divergence.source_divergences(read_table(spark, tables_dir, "documents"))


def verified_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against a copy in which a third of the texts lost their capitals."""
    docs = read_table(spark, tables_dir, "documents")
    before = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    uncapitalised = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf, copy = manifest.leaf_digest(*before, F.col("text")), F.when(changed, manifest.leaf_digest(*before, uncapitalised))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), copy.alias("copy"))
    proven = manifest.with_proofs(leaves, "leaf", "lang", ["doc_id"])
    folded = manifest.folded(F.coalesce("copy", "leaf"), F.col("proof"))
    proof = manifest.proof_digest(F.col("proof"))
    checked = proven.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def joined_encodings_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = tree_bpe.encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_bytes") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2(tree_bpe.decoded_text(F.col("token_bytes"), path).cast("binary"), 256).alias("decoded_sha256"),
    )
