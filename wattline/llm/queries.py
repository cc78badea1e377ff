"""Named queries over the text tables, each a function of ``(spark, data_dir)``.

They run the operators over whole tables and add digests of what the operators return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import alignment, bpe, exact_dedup, packing, page_text, perplexity, secret_scan, sharding, simhash, suffix_dedup
from wattline.tables import read_table


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one stays of those with the same text, and the text's SHA-256."""
    docs = read_table(spark, data_dir, "documents")
    digest = F.sha2(exact_dedup.plain(F.col("text")), 256)
    return exact_dedup.equal_texts(docs.select("doc_id", "text", digest.alias("text_sha256")), carry=["text_sha256"])


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its SimHash and the smallest id among its near copies."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the number and digest of its token ids, and the digest of their decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.encode(docs, bpe.tokenizer_file(), decoded="decoded")
    n = F.octet_length("token_ids") / 4
    return coded.select("doc_id", n.cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), bpe.tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = page_text.extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether quality rules keep it."""
    judged = perplexity.judge(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials, with counts and a digest of those found by pattern."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"))
    by_pattern = F.filter("spans", lambda s: s.kind != secret_scan.NOVEL)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    kinds = F.transform("spans", lambda s: s.kind)
    counts = [F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in byte strings of 400 that occur elsewhere, and the digest of the rest."""
    cut = suffix_dedup.remove(suffix_dedup.repeated_spans(read_table(spark, data_dir, "documents")))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.octet_length("kept").cast("long").alias("n_kept"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24 and its slot there, by a reproducible shuffle of the rows in order of their ids."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.deal(sized, 24, ["doc_id", "size", "text_crc32"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how often the corpus links the same ids."""
    found = alignment.aligned(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored, _ = alignment.score(found.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
