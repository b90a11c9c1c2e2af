"""Line deduplication with a log-template tree.

Boilerplate repeats across documents with small changes: a date, a name, a number. As
in log parsing, lines descend a tree of fixed depth, by their number of words and then
by their first words, with words that hold digits taken as variable. At each leaf, a
word that many documents have at one position belongs to the template, and all other
words there are variable fields. In a large leaf the values of a field are frequent
too, so a line also counts for the templates that turn its least frequent words into
fields, one after the other.

Templates that recur are boilerplate if they stand in different surroundings. Lines of
boilerplate stand together, so once the outer lines of a block are known, the inner ones
are judged by what lies beyond these.

Every step is a grouped count, so a leaf that holds a third of all lines is still
counted by all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableworks.llm.columns import let
from tableworks.session import shared_dir

FIELD = "<*>"


def masked(words: Column) -> Column:
    """``words``, one or several separated by spaces, with those that hold digits taken as variable."""
    return F.regexp_replace(words, "[^ ]*[0-9][^ ]*", FIELD)


def opening(line: Column, depth: int) -> Column:
    """A line's first ``depth`` words, hashed."""
    return F.xxhash64(masked(F.substring_index(line, " ", depth)))


def spaces(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))


def templates(least: Column) -> Column:
    """Hashes of a line's templates with at least ``least`` fixed words, of which the most frequent ones stay longest.

    Uses the columns ``leaf``, ``words`` and ``fixed``, the leaf's fixed words with their counts.
    """
    counted = F.transform("words", lambda w, i: F.struct((-F.coalesce(F.try_element_at("fixed", F.concat_ws(" ", i, w)), F.lit(0))).alias("n"), i.alias("at"), w.alias("word")))
    by_count = F.array_sort(F.filter(counted, lambda x: x["n"] < 0))
    start = F.struct(F.lit(0).cast("long").alias("hash"), F.lit(0).alias("size"), F.array().cast("array<bigint>").alias("all"))

    def add(done: Column, x: Column) -> Column:
        return let(done["hash"].bitwiseXOR(F.xxhash64(x["at"], x["word"])), lambda h: F.struct(
            h.alias("hash"), (done["size"] + 1).alias("size"),
            F.when(done["size"] + 1 >= least, F.concat(done["all"], F.array(F.xxhash64("leaf", h)))).otherwise(done["all"]).alias("all")))

    return F.when(F.size(by_count) >= least, F.aggregate(by_count, start, add, lambda done: done["all"]))


def in_different_places(held: DataFrame, copied_share: float) -> DataFrame:
    """The templates of ``held`` that stand between enough different pairs of lines.

    Copies of one document have the same neighbours but for a few edits, so no single
    pair may stand in more than ``copied_share`` of the texts. A text with nothing else
    in it tells nothing.
    """
    once = held.groupBy("template", "text_key").agg(F.min("above").alias("above"), F.min("below").alias("below"), F.first("needed").alias("needed"))
    return (
        once.where("above IS NOT NULL OR below IS NOT NULL")
        .groupBy("template", "above", "below").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
        .groupBy("template").agg(F.count("*").alias("different"), F.max("n").alias("most"), F.sum("n").alias("n"), F.first("needed").alias("needed"))
        .where((F.col("different") >= F.col("needed")) & (F.col("most") <= copied_share * F.col("n")))
        .select("template")
    )


def boilerplate(held: DataFrame, copied_share: float) -> DataFrame:
    """The rows of ``held(text_key, line, place, template, needed, above, below)`` whose lines are boilerplate.

    Each pass looks past the lines found so far, until none is added.
    """
    text = Window.partitionBy("text_key")
    line = Window.partitionBy("text_key", "place")
    held, found = held.withColumn("found", F.lit(False)), 0
    while True:
        hit = in_different_places(held, copied_share).withColumn("hit", F.lit(True))
        held = held.join(hit, "template", "left").withColumn("found", F.col("found") | F.max(F.coalesce("hit", F.lit(False))).over(line)).drop("hit")
        # A line next to a found one takes over that line's neighbour.
        for side, order in (("above", F.col("place")), ("below", -F.col("place"))):
            ordered = text.orderBy(order)
            past = F.coalesce(F.max("found").over(ordered.rangeBetween(-1, -1)), F.lit(False))
            held = held.withColumn("past", past).withColumn(side, F.last(F.when(~F.col("past"), F.struct(side)), ignorenulls=True).over(ordered.rangeBetween(Window.unboundedPreceding, 0))[side])
        held = held.drop("past").checkpoint()
        before, found = found, held.where("found").count()
        if found == before:
            return held.where("found")


def drop_recurring_lines(
    docs: DataFrame, min_docs: int = 10, min_words: int = 4, depth: int = 3, fixed_share: float = 0.6, copied_share: float = 0.5, min_docs_short: int = 20
) -> DataFrame:
    """``docs`` without the lines whose template recurs in at least ``min_docs`` different texts and surroundings.

    Returns all columns of ``docs``; ``text`` loses the lines, and ``n_lines`` and ``n_dropped`` are added
    (replacing columns of these names). A template must be fixed in at least ``fixed_share`` of its words.
    Short answers recur by chance, so lines under ``min_words`` words must repeat exactly, in at least
    ``min_docs_short`` texts and surroundings; single words stay. Copies of one document share lines, but
    also what surrounds them; a template is not boilerplate if the same two neighbours stand in more than
    ``copied_share`` of its texts.

    Blank lines stay. Null texts stay null and have no lines. Equal texts count once and
    lose the same lines.
    """
    spark = docs.sparkSession
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    texts = docs.select("text", F.unhex(F.md5("text")).alias("text_key"))
    # A leaf of the tree: the number of words and the opening. Neighbours are told apart by their openings alone;
    # blank lines and single words are passed over.
    numbered = F.transform(F.split("text", "\n"), lambda words, i: F.struct(i.alias("line"), words.alias("words")))
    with_neighbours = let(F.filter(numbered, lambda x: F.contains(F.trim(x["words"]), F.lit(" "))), lambda lines: let(
        F.transform(lines, lambda x: opening(x["words"], depth)),
        lambda openings: F.transform(lines, lambda x, i: F.struct(
            x["line"].alias("line"), i.alias("place"), x["words"].alias("words"), F.xxhash64(spaces(x["words"]), F.get(openings, i)).alias("leaf"),
            F.when(i > 0, F.get(openings, i - 1)).alias("above"), F.get(openings, i + 1).alias("below"))),
    ))
    lines = texts.where("text IS NOT NULL").select("text_key", F.inline(with_neighbours))
    crowded = lines.groupBy("leaf").agg(F.count("*").alias("n"), F.min("text_key").alias("a"), F.max("text_key").alias("b")).where((F.col("n") >= min_docs) & (F.col("a") < F.col("b")))
    candidates = lines.join(crowded.select("leaf"), "leaf").dropDuplicates(["text_key", "line"]).withColumn("words", F.split(masked(F.col("words")), " ")).checkpoint()

    # Words that enough texts have at one position of a leaf.
    words = candidates.select("text_key", "leaf", F.posexplode("words").alias("at", "word"))
    fixed = (
        words.where(F.col("word") != FIELD)
        .groupBy("leaf", "at", "word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_docs)
        .groupBy("leaf")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(" ", "at", "word"), "n"))).alias("fixed"))
    )
    short = F.size(F.array_remove("words", "")) < min_words
    least = F.when(short, F.size("words")).otherwise(F.ceil(fixed_share * F.size("words")))
    placed = (
        candidates.join(fixed, "leaf")
        .select("text_key", "line", "place", "above", "below", F.when(short, min_docs_short).otherwise(min_docs).alias("needed"), F.explode(templates(least)).alias("template"))
        .checkpoint()
    )
    recurring = placed.groupBy("template", "text_key").agg(F.first("needed").alias("needed")).groupBy("template").agg(F.count("*").alias("n"), F.first("needed").alias("needed")).where("n >= needed")
    found = boilerplate(placed.join(recurring.select("template"), "template"), copied_share)
    dropped = found.groupBy("text_key").agg(F.collect_set("line").alias("dropped"))

    plain = docs.drop("n_lines", "n_dropped")
    joined = plain.withColumn("_key", F.unhex(F.md5("text"))).join(dropped.withColumnRenamed("text_key", "_key").withColumnRenamed("dropped", "_dropped"), "_key", "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_dropped", i)), "\n")
    counts = {"n_lines": F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long"), "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long")}
    return (
        joined.withColumns({n: F.when(F.col("text").isNull() | F.col("_dropped").isNull() & F.lit(n == "n_dropped"), 0).otherwise(c) for n, c in counts.items()})
        .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept))
        .select(*plain.columns, *counts)
    )
