"""The operators applied to the tables ``documents``, ``benchmark``, ``pages`` and ``embeddings`` of a folder.

Each function takes ``(spark, data_dir)`` and judges, scans or packs every row.
Tokenizer files are looked for in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import (
    contamination, fill_in_middle, packing, repetition, secrets, shared_passages, simhash, token_counts, token_files,
    url_templates, vector_codes, warc,
)
from kindred.llm.batches import store
from kindred.llm.url_templates import ALLOW, BLOCK, Rule
from kindred.session import work_dir

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return repetition.repetition_report(table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the pieces and scores of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=str(tokenizer_file("piece_bpe_32k.model")))
    # Pieces that stand for no text, such as the mark of a text's beginning, are ordinary text where they are spelled out.
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    vocabulary = token_counts.Vocabulary(tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)))
    return token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and where all of them stand."""
    documents = table(spark, data_dir, "documents")
    found = secrets.find_secrets(documents, secrets.learn_formats(documents))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("found", lambda s: s["kind"] != secrets.KINDS[secrets.LEARNED])
    return found.select(
        "doc_id", *map(number, secrets.KINDS),
        _digest(listed(by_pattern)).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by what its path template looks like."""
    return url_templates.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken").read_bytes()
    return packing.pack_documents(table(spark, data_dir, "documents"), ranks)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = contamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _digest(F.concat_ws(",", "items")).alias("items_sha256"), "contaminated",
    )


def documents_without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words that occur elsewhere too."""
    found = shared_passages.remove_shared_passages(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _digest(F.col("kept")).alias("kept_sha256"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and list the records that are read back."""
    path = work_dir(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "problem",
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and its error, with the errors of each label added up."""
    codes, codebooks = vector_codes.compress(table(spark, data_dir, "embeddings"), keep=["label"])
    codes = store(codes, "embedding-codes")
    # A table with one row for each label; Spark sends it to all tasks if it is small.
    labels = store(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    rows = codes.join(labels.withColumnRenamed("label", "own"), F.col("label").eqNullSafe(F.col("own")))
    return rows.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and rearranged for filling in a middle part, and whether that can be undone."""
    rows = fill_in_middle.rearrange(table(spark, data_dir, "documents"))
    return rows.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        _digest(F.col("output")).alias("output_sha256"), _digest(fill_in_middle.restored()).alias("restored_sha256"),
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and list the documents that are read back."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json").read_text())
    return token_files.read_token_files(spark, path, with_ids=False).withColumnRenamed("key", "doc_id")
