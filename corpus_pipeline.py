"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)``. It works on every
document that the stage before it kept, and its result is written as a table
before the next one starts. All stages but the last return the columns of the
table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import contamination, packing, repetition, secrets, simhash
from kindred.llm.batches import store
from kindred.llm.queries import table, tokenizer_file


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop very short documents and those that mostly repeat themselves."""
    return repetition.drop_repetitive(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat items of the table ``benchmark``."""
    return contamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; ``n_chars`` follows the new text."""
    masked = secrets.mask_secrets(docs, secrets.learn_formats(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken").read_bytes())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
