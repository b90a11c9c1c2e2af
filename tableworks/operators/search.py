"""A saved full-text index and ranked searches in it.

The index is a table of words, each with the documents that have it, sorted by word: a
search reads only the parts of the files that hold its words, and never the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INDEX_SCHEMA = "word string, doc_id bigint, occurrences bigint, doc_words bigint"
TOTALS_SCHEMA = "documents bigint, words bigint"
# How soon repeats of a word stop to matter, and how much the length of a document does.
SATURATION, LENGTH_SHARE = 1.2, 0.75
WORDS_PER_FILE = 500_000


def search_words(text: Column) -> Column:
    """The runs of letters and decimal digits in lower case, in order, repeats included."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)


def markup_to_spaces(html: Column) -> Column:
    """``html`` with each tag and then each entity replaced by a space."""
    return F.regexp_replace(F.regexp_replace(html, "<[^>]*>", " "), "&#?[A-Za-z0-9]+;", " ")


def word_counts(words: Column) -> Column:
    """Each different word of the sorted array ``words`` with how often it occurs."""
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))
    ends = F.concat(F.slice(starts, 2, F.size(words)), F.array(F.size(words)))
    return F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda x: F.struct(F.get(words, x["start"]).alias("word"), (x["end"] - x["start"]).cast("bigint").alias("occurrences")))


def write_index(docs: DataFrame, path: str) -> None:
    """Write an index of ``docs(doc_id, text)``, one row for each document, to the new folder ``path``.

    Words are counted within their document, and the number of files follows the number of
    words, so that no task needs more memory for a larger index.
    """
    spark = docs.sparkSession
    words = docs.select("doc_id", F.sort_array(search_words(F.col("text"))).alias("words")).where(F.size("words") > 0)
    totals = words.agg(F.count("*").alias("documents"), F.coalesce(F.sum(F.size("words")), F.lit(0)).cast("bigint").alias("words"))
    totals.write.parquet(f"{path}/totals")
    files = max(spark.sparkContext.defaultParallelism, -(-spark.read.schema(TOTALS_SCHEMA).parquet(f"{path}/totals").first().words // WORDS_PER_FILE))
    counted = words.select("doc_id", F.size("words").cast("bigint").alias("doc_words"), F.inline(word_counts(F.col("words"))))
    # Ranges of word and document, so that a word of very many documents is spread over files.
    counted.select("word", "doc_id", "occurrences", "doc_words").repartitionByRange(files, "word", "doc_id").sortWithinPartitions("word", "doc_id").write.parquet(f"{path}/words")


def search(spark: SparkSession, path: str, query: str, top: int) -> DataFrame:
    """The ``top`` best documents of the index at ``path`` for the words in ``query``: ``rank, doc_id, score``.

    Scores are BM25 sums over the different words of the query. Documents without any of
    them are left out, and equal scores go by the smaller id.
    """
    found = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/words")
    wanted = [row.word for row in spark.range(1).select(F.explode(F.array_distinct(search_words(F.lit(query)))).alias("word")).collect()]
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{path}/totals").first()
    hits = found.where(F.col("word").isin(wanted))
    rarity = F.log(1 + (totals.documents - F.col("having") + 0.5) / (F.col("having") + 0.5))
    length = F.col("doc_words") * totals.documents / max(totals.words, 1)
    weight = (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length))
    having = F.broadcast(hits.groupBy("word").agg(F.count("*").alias("having")))  # one row for each word of the query
    best = hits.join(having, "word").groupBy("doc_id").agg(F.sum(rarity * weight).alias("score")).orderBy(F.desc("score"), "doc_id").limit(top)
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), "doc_id")).alias("rank"), "doc_id", "score")
