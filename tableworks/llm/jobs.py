"""The corpus operators bound to the corpus tables.

Each job reads whole tables from ``base_dir`` and returns one row for each document,
page or piece. Texts and lists come back as digests that are small enough to compare
between runs; the operators themselves return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm import decontaminate, html, jaccard, licenses, lines, packing, passages, quality, secrets, sharding, simhash, whitening


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document stand in a ten-word passage of a benchmark item."""
    found = decontaminate.find_benchmark_words(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def recurring_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's lines, how many of them are boilerplate, and the text without these."""
    kept = lines.drop_recurring_lines(read(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where credentials and random strings stand in each document."""
    found = secrets.find_secrets(read(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("formats", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    everything = secrets.listed(F.sort_array(F.concat("formats", "random")))
    return found.select("doc_id", *map(count, secrets.FORMATS), F.sha2(secrets.listed(F.col("formats")), 256).alias("base_sha256"), everything.alias("spans"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    groups = simhash.group_near_duplicates(read(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html.extract_main_text(read(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of each document, and whether it is fit to keep."""
    judged = quality.judge_quality(read(spark, base_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the passages of 50 words and more that an earlier one has."""
    kept = passages.remove_repeated_passages(read(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each document's tokens go in training sequences of 2,048.

    ``tokenizer_file`` is ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR unless given.
    """
    return packing.pack_documents(read(spark, base_dir, "documents"), tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    dealt = sharding.shard_documents(read(spark, base_dir, "documents"), shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License mentions in each document, and how sure the best of them is."""
    found = licenses.find_licenses(read(spark, base_dir, "documents"))
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(x, lambda m: m["label"]) for x in lists]))), ",")
    starts = F.transform("phrases", lambda m: m["start"])
    best = F.array_max(F.concat(F.transform("detections", lambda m: m["score"]), F.when(F.size("phrases") > 0, F.array(F.lit(0.5))).otherwise(F.array(F.lit(0.0)))))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "detections").alias("labels"), best.alias("score"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight leading components of each embedding, whitened, from entries in steps of 1/1024."""
    entry = F.col("embedding")
    bad = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = read(spark, base_dir, "embeddings").where(entry.isNotNull() & ~bad)
    fixed = rows.select("vec_id", F.transform(entry, lambda c: (F.floor(1024 * c.cast("double")) + 100_000).cast("long")).alias("vector"))
    return whitening.whiten(fixed, components=8)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.group_similar(read(spark, base_dir, "documents"), shingle=3, percent=90)
