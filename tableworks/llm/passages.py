"""Substring deduplication: long word passages that an earlier document already has.

Three steps, each over all documents:

1. Candidates. Of every window of ``window`` words, the smallest hash of the short word
   runs in it is kept. A window that two texts share has the same smallest hash in both,
   so only windows whose kept hash recurs need a closer look.
2. Confirmation. These windows are grouped by a hash of all their words. Where one
   recurs, it belongs to the document with the smallest id, and neighbouring windows of
   one owner form a passage.
3. Location. The passages are cut into blocks and compiled into Aho-Corasick automata,
   one for each shard of passages. Documents stream through the automata of the shards
   that they share windows with; every block found is extended word by word, which gives
   each occurrence exactly.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.llm.columns import BLANKS, let, split_words
from tableworks.session import new_output_dir

GRAM = 8
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
# Passage words that one automaton holds, and documents that one task streams through it.
SHARD_WORDS = 500_000
SHARD_DOCS = 5_000
# Words that one automaton takes at most; there are only 1.1 million characters to stand for them.
MAX_WORDS = 1_000_000


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder; compressed, unlike a checkpoint."""
    path = new_output_dir(df.sparkSession, "passages")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, from running sums of a polynomial."""
    n = len(words)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * np.cumprod(np.full(n, BASE, np.uint64)), out=sums[1:])
    mixed = (sums[size:] - sums[:-size]) * np.cumprod(np.full(n - size + 1, INVERSE, np.uint64))
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(27))


def smallest_in(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (size - span)], values[size - span :])


def window_marks(hashes: np.ndarray, window: int) -> np.ndarray:
    """The kept hash of each window."""
    return smallest_in(run_hashes(hashes, GRAM), window - GRAM + 1)


def kept_hashes(docs: DataFrame, window: int) -> DataFrame:
    """``docs(doc_id, text)`` with at least ``window`` words as ``(words_key, doc_id, marks)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, marks = [], [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                words = (text.as_py() or b"").split()
                if len(words) >= window:
                    rows.append(i)
                    keys.append(hashlib.md5(b" ".join(words)).hexdigest())
                    marks.append(np.unique(window_marks(word_hashes(words), window)).view(np.int64))
            yield pa.record_batch([pa.array(keys, pa.string()), batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(marks, pa.list_(pa.int64()))], ["words_key", "doc_id", "marks"])

    return docs.select("doc_id", "text").mapInArrow(run, "words_key string, doc_id long, marks array<long>")


def candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Windows of ``texts(number, doc_id, text, marks)`` whose kept hash is in ``marks``, as ``(hash, doc_id, number, at)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, doc_id, text, marks in zip(*(batch.column(c) for c in ("number", "doc_id", "text", "marks"))):
                hashes = word_hashes(text.as_py().encode("utf-8", "surrogatepass").split())
                at = np.flatnonzero(np.isin(window_marks(hashes, window), marks.values.to_numpy().view(np.uint64)))
                found = run_hashes(hashes, window)[at].view(np.int64)
                yield pa.record_batch([pa.array(found), *(pa.array(np.full(len(at), x.as_py(), np.int64)) for x in (doc_id, number)), pa.array(at)], ["hash", "doc_id", "number", "at"])

    return texts.select("number", "doc_id", "text", "marks").mapInArrow(run, "hash long, doc_id long, number long, at long")


def passages(owners: DataFrame, window: int) -> DataFrame:
    """Passages of ``owners(number, doc_id, text, starts)``: maximal runs of owned windows, as ``(number, doc_id, text, n)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, doc_id, text, starts in zip(*(batch.column(c).to_pylist() for c in ("number", "doc_id", "text", "starts"))):
                words, starts = text.encode("utf-8", "surrogatepass").split(), np.sort(np.array(starts))
                for part in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                    found = words[part[0] : part[-1] + window]
                    rows.append((number, doc_id, b" ".join(found).decode("utf-8", "surrogatepass"), len(found)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)], ["number", "doc_id", "text", "n"])

    return owners.select("number", "doc_id", "text", "starts").mapInArrow(run, "number long, doc_id long, text string, n long")


class PassageFinder:
    """Finds where documents repeat ``window`` or more consecutive words of given passages.

    Each word of the passages becomes one character, so that the automaton and all
    comparisons work on whole words. Any window of a passage holds a whole block of half its length.
    """

    def __init__(self, found: list[tuple[int, str]], window: int) -> None:
        self.window, self.block = window, window // 2
        self.letters: dict[bytes, str] = {}
        self.texts = [(doc_id, self._letters(text, True)) for doc_id, text in found]
        blocks: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text) in enumerate(self.texts):
            for at in range(0, len(text) - self.block + 1, self.block):
                blocks[text[at : at + self.block]].append((n, at))
        self.automaton = ahocorasick.Automaton()
        for block, places in blocks.items():
            self.automaton.add_word(block, places)
        self.automaton.make_automaton()

    def _letters(self, text: str, learn: bool) -> str:
        words = text.encode("utf-8", "surrogatepass").split()
        if learn:
            for word in words:
                if word not in self.letters:
                    code = len(self.letters) + 1
                    self.letters[word] = chr(code if code < 0xD800 else code + 0x800)
        return "".join([self.letters.get(w, "\0") for w in words])

    def repeats(self, doc_id: int, text: str) -> list[tuple[int, int]]:
        """Word ranges of ``text`` that repeat passages of documents with smaller ids."""
        own, done, ranges = self._letters(text, False), {}, []
        for last, places in self.automaton.iter(own):
            for n, at in places:
                owner, passage = self.texts[n]
                shift = last - self.block + 1 - at
                if owner >= doc_id or done.get((n, shift), -1) >= last:
                    continue
                low, high = last - self.block + 1, last + 1
                while low > max(0, shift) and own[low - 1] == passage[low - 1 - shift]:
                    low -= 1
                while high < min(len(own), shift + len(passage)) and own[high] == passage[high - shift]:
                    high += 1
                done[n, shift] = high - 1
                if high - low >= self.window:
                    ranges.append((low, high))
        merged: list[tuple[int, int]] = []
        for low, high in sorted(ranges):
            if merged and low <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
            else:
                merged.append((low, high))
        return merged


def finders(found: list[tuple[int, str]], window: int, max_words: int = MAX_WORDS) -> list[PassageFinder]:
    """Finders for all passages ``(doc_id, text)``, each of up to ``max_words`` words; mostly one.

    Longer passages are cut into pieces that overlap by all but one word of a window, so every window is whole in one.
    """
    batches, room = [[]], max_words
    for doc_id, text in found:
        words = text.split(" ")
        for start in range(0, max(1, len(words) - window + 1), max_words - window + 1):
            piece = words[start : start + max_words]
            if len(piece) > room:
                batches.append([])
                room = max_words
            batches[-1].append((doc_id, text if len(piece) == len(words) else " ".join(piece)))
            room -= len(piece)
    return [PassageFinder(batch, window) for batch in batches]


def locate(found: DataFrame, routed: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Repeated ranges ``(number, ranges)`` of the documents ``routed(number, owner)`` to owners of passages."""
    shards = max(1, -(-(found.agg(F.sum("n")).first()[0] or 0) // SHARD_WORDS))
    shard_of = lambda number: F.pmod(F.xxhash64(number), F.lit(shards))
    streams = routed.select("number", shard_of("owner").alias("shard")).distinct()
    tasks = streams.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_DOCS).alias("tasks"))
    learned = found.withColumn("shard", shard_of("number")).join(tasks, "shard").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    read = streams.join(tasks, "shard").withColumn("task", F.pmod(F.xxhash64("number"), "tasks")).join(texts, "number")
    columns = lambda df, kind: df.select("shard", F.col("task").cast("long").alias("task"), F.lit(kind).alias("kind"), "number", "doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, learning, learned = None, [], None
        for batch in batches:
            numbers, ranges = [], []
            for shard, task, kind, number, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if group != (shard, task):
                    group, learning, learned = (shard, task), [], None
                if kind == 0:
                    learning.append((doc_id, text))
                    continue
                learned = learned or finders(learning, window)
                numbers.append(number)
                ranges.append([{"low": low, "high": high} for finder in learned for low, high in finder.repeats(doc_id, text)])
            kind = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
            yield pa.record_batch([pa.array(numbers, pa.int64()), pa.array(ranges, kind)], ["number", "ranges"])

    both = columns(learned, 0).unionByName(columns(read, 1)).repartition("shard", "task").sortWithinPartitions("shard", "task", "kind")
    return both.mapInArrow(run, "number long, ranges array<struct<low:int,high:int>>")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``docs(doc_id, text)`` every word in a window that a smaller ``doc_id`` also has.

    A window is ``window`` consecutive words, separated by ASCII white space. Returns one
    row for each input row: ``doc_id``, ``text`` (the words left, joined by one space),
    ``n_words`` before and ``n_removed``.

    All windows are judged on the input texts. Null texts have no words. Rows with a null
    id stay whole and take nothing from others; rows of equal id do not affect each other.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Of texts with the same words, the first stands for all; it already has every window of the others.
    kept = kept_hashes(docs.where("doc_id IS NOT NULL"), window).groupBy("words_key").agg(F.min("doc_id").alias("first_id"), F.first("marks").alias("marks"))
    kept = written(kept.withColumn("number", F.monotonically_increasing_id()))
    marks = kept.select("number", F.explode("marks").alias("mark"))
    recurring = marks.groupBy("mark").agg(F.min("number").alias("a"), F.max("number").alias("b")).where("a < b").select("mark")
    shared = marks.join(recurring, "mark").groupBy("number").agg(F.collect_list("mark").alias("marks"))

    words = split_words(F.col("text"), BLANKS)
    texts = docs.withColumn("words_key", F.md5(F.array_join(words, " ")))
    # Ids may repeat, so the words must be the same too. Written as a prefix test: an equality would
    # become a join key, and then be computed for every document and not only for these.
    same = F.col("words_key").startswith(F.md5(F.array_join(words, " ")))
    suspects = written(
        kept.drop("marks").join(shared, "number").join(docs, F.col("first_id") == F.col("doc_id")).where(same).drop("first_id").dropDuplicates(["words_key"])
    )
    windows = written(candidate_windows(suspects, window))
    owned = written(
        windows.groupBy("hash").agg(F.min(F.struct("doc_id", "number", "at")).alias("first"), F.max("number").alias("last"), F.min("number").alias("least"))
        .where("least < last").select("hash", "first")
    )
    starts = owned.groupBy(F.col("first.number").alias("number")).agg(F.collect_list("first.at").alias("starts"))
    found = written(passages(suspects.join(starts, "number"), window))
    routed = windows.join(owned, "hash").where("doc_id > first.doc_id").select("number", F.col("first.number").alias("owner")).distinct()
    ranges = locate(found, routed, suspects.select("number", "doc_id", "text"), window).groupBy("number").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    cuts = kept.drop("marks").join(ranges, "number", "left").drop("number")

    whole = F.col("doc_id") > F.col("first_id")
    stay = lambda w: F.when(whole, F.array().cast("array<string>")).when(F.col("doc_id").isNull() | F.col("ranges").isNull(), w).otherwise(
        F.filter(w, lambda _, i: ~F.exists("ranges", lambda r: (r["low"] <= i) & (i < r["high"]))))
    result = let(words, lambda w: let(stay(w), lambda s: F.struct(
        F.array_join(s, " ").alias("text"), F.size(w).cast("long").alias("n_words"), (F.size(w) - F.size(s)).cast("long").alias("n_removed"))))
    return texts.join(cuts, "words_key", "left").select("doc_id", result.alias("result")).select("doc_id", "result.*")
