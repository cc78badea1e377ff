"""From raw documents to training sequences, in stages that are each stored.

Each stage is a function of ``(spark, docs, data_dir)``; what it returns is written as
Parquet and read again as the documents of the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import bpe, exact_dedup, packing, perplexity, secret_scan, simhash
from wattline.llm.membership import with_row_key, without
from wattline.session import shared_root
from wattline.tables import read_table


# Ids can be missing or repeated, so documents are judged and removed by a key of their row.
ROW = "_row_key"


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = with_row_key(docs, ROW)
    return without(rows, perplexity.judge(rows, ROW).where(~F.col("kept")), ROW).drop(ROW)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, of those with the largest id."""
    rows = with_row_key(docs, ROW, F.col("doc_id"))
    return without(rows, exact_dedup.equal_texts(rows, ROW).where(~F.col("kept")), ROW).drop(ROW)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, of those with the smallest id; one without an id only if none has any."""
    rows = with_row_key(docs, ROW, F.col("doc_id").isNull(), F.col("doc_id"))
    return without(rows, simhash.near_copies(rows, ROW).where(~F.col(ROW).eqNullSafe(F.col("component_id"))), ROW).drop(ROW)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials masked; ``n_chars`` follows the text."""
    return secret_scan.redact(docs).withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text").cast("long")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences."""
    return packing.pack(docs, bpe.tokenizer_file())


STAGES = [
    ("quality_rules", keep_good_text),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed sequences."""
    folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        out = stage(spark, docs, data_dir)
        out.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(out.schema).parquet(f"{folder}/{name}")
    return docs
