"""Benchmark decontamination by winnowed word fingerprints.

Each text keeps, for every window of consecutive word n-grams, the n-gram with the
smallest hash (the leftmost of equals). Two texts that share ``window`` words in a row
share the same n-grams there, so both keep the same one: joining the kept fingerprints
finds every shared window. Each match fixes how the two texts line up, and comparing
their words along that line gives the exact shared passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableworks.llm.columns import NON_WORD, NON_WORD_ANY_CASE, ascii_lower, let, split_words, upto, word_grams

GRAM = 5


def winnowed(words: Column, window: int) -> Column:
    """Fingerprints ``(at, hash)`` kept from ``words``: at least one from every ``window`` consecutive words."""
    spread = window - GRAM + 1

    def leftmost_smallest(grams: Column) -> Column:
        def at(start: Column) -> Column:
            nth = [F.get(grams, start + j) for j in range(spread)]

            def first(smallest: Column) -> Column:
                found = F.lit(spread - 1)
                for j in reversed(range(spread - 1)):
                    found = F.when(nth[j] == smallest, j).otherwise(found)
                return start + found

            return let(F.least(*nth), first)

        kept = F.array_distinct(F.transform(upto(F.size(grams) - (spread - 1)), at))
        return F.transform(kept, lambda i: F.struct(i.alias("at"), F.get(grams, i).alias("hash")))

    return let(word_grams(words, GRAM), leftmost_smallest)


def whole_grams(words: Column, size: int) -> Column:
    """Fingerprints of every run of ``size`` words."""
    return F.transform(word_grams(words, size), lambda h, i: F.struct(i.alias("at"), h.alias("hash")))


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of ``docs(doc_id, text)`` stand in a passage of ``benchmark(item_id, text)``.

    A passage is ``window`` consecutive words of an item, or the whole item if it is
    shorter; ``window`` must be at least 6. Words are compared in ASCII lower case,
    without punctuation. Returns one row for each input row: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any passage), ``items`` (ids of the items found, as sorted
    strings), ``n_items`` and ``contaminated``.

    Null texts have no words. Items with equal ids count once; an item with a null id
    marks words but is not listed. Repeated documents each get their row, and other
    columns of the inputs are ignored.
    """
    if window <= GRAM:
        raise ValueError(f"window must be over {GRAM} words")
    items = (
        benchmark.select(F.col("item_id").cast("string").alias("item"), split_words(ascii_lower(F.col("text")), NON_WORD).alias("item_words"))
        .where(F.size("item_words") > 0)
        .distinct()
    )
    # Items below the window length need n-grams of just their length: a handful of lengths at most.
    short = sorted(r[0] for r in items.where(F.size("item_words") < window).select(F.size("item_words")).distinct().collect())

    item_prints = F.when(F.size("item_words") >= window, winnowed(F.col("item_words"), window))
    for n in short:
        item_prints = item_prints.when(F.size("item_words") == n, whole_grams(F.col("item_words"), n))
    item_prints = items.select("item", "item_words", F.inline(item_prints)).withColumnRenamed("at", "item_at")

    texts = docs.select("doc_id", "text", F.md5("text").alias("text_key"))
    doc_prints = let(
        split_words(ascii_lower(F.col("text")), NON_WORD),
        lambda words: F.concat(winnowed(words, window), *[whole_grams(words, n) for n in short]),
    )
    aligned = (
        texts.select("text_key", F.inline(doc_prints))
        .join(item_prints.select("item", F.xxhash64("item_words").alias("words_key"), "item_at", "hash"), "hash")
        .groupBy("text_key", "item", "words_key")
        .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
        .join(items.withColumn("words_key", F.xxhash64("item_words")).withColumnRenamed("item", "item_id"), "words_key")
        .where(F.col("item").eqNullSafe(F.col("item_id")))
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("item", "item_words", "shifts")).alias("candidates"))
    )

    def passages(words: Column) -> Column:
        """For each candidate item, the positions of the words that its passages cover."""

        def along(shift: Column, item_words: Column) -> Column:
            need = F.least(F.size(item_words), F.lit(window))
            same = F.array_join(F.transform(item_words, lambda w, i: F.when(F.get(words, i + shift) == w, "1").otherwise("0")), "")
            starts = let(same, lambda s: F.filter(upto(F.size(item_words) - need + 1), lambda i: F.substr(s, i + 1, need) == F.repeat(F.lit("1"), need)))
            return F.flatten(F.transform(starts, lambda i: F.sequence(i + shift, i + shift + need - 1)))

        return F.transform(
            "candidates",
            lambda c: F.struct(c["item"].alias("item"), F.array_distinct(F.flatten(F.transform(c["shifts"], lambda s: along(s, c["item_words"])))).alias("covered")),
        )

    found = F.when(F.col("candidates").isNotNull(), F.filter(let(split_words(ascii_lower(F.col("text")), NON_WORD), passages), lambda c: F.size(c["covered"]) > 0))
    matched = texts.join(aligned, "text_key", "left").select("doc_id", F.size(split_words(F.col("text"), NON_WORD_ANY_CASE)).cast("long").alias("n_words"), found.alias("found"))
    listed = F.sort_array(F.array_distinct(F.filter(F.transform("found", lambda c: c["item"]), lambda i: i.isNotNull())))
    return (
        matched.withColumn("n_hit", F.coalesce(F.size(F.array_distinct(F.flatten(F.transform("found", lambda c: c["covered"])))), F.lit(0)).cast("long"))
        .withColumn("items", F.coalesce(listed, F.array().cast("array<string>")))
        .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items", (F.col("n_hit") > 0).alias("contaminated"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, with all their columns."""
    found = find_benchmark_words(docs.select(F.md5("text").alias("doc_id"), "text"), benchmark, window)
    leaked = found.where("contaminated").select(F.col("doc_id").alias("text_key")).distinct()
    return docs.select(F.struct("*").alias("row"), F.md5("text").alias("text_key")).join(leaked, "text_key", "left_anti").select("row.*")
