"""Sharding by best-fit-decreasing bin packing.

Groups of equal texts are indivisible. In order of falling size, each enters the bin
with the least room that still holds it, which a balanced tree of the bins' remaining
room finds in logarithmic time. A group above an even share has a bin of its own, so
that it does not set the size of the others. Groups are far too many to place one by
one, so all but the largest are first gathered into lots by a hash of their text; a
bounded number of large groups and lots is then packed.
"""

from __future__ import annotations

import heapq
import random
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.llm.numbering import number_within

# Hashed lots; a group over this share of all bytes is packed on its own, so there are at most as many of these.
LOTS = 8192


class RoomTree:
    """A treap of bins by remaining room: random priorities keep it balanced."""

    def __init__(self) -> None:
        self.root: list[Any] | None = None
        self.random = random.Random(0)

    def _split(self, node, key):
        """Bins below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return [*node[:3], low], high
        low, high = self._split(node[2], key)
        return low, [*node[:2], high, node[3]]

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return [*low[:3], self._merge(low[3], high)]
        return [*high[:2], self._merge(low, high[2]), high[3]]

    def add(self, room: int, number: int) -> None:
        low, high = self._split(self.root, (room, number))
        self.root = self._merge(self._merge(low, [(room, number), self.random.random(), None, None]), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the fullest bin that has room for ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(high, (node[0][0], node[0][1] + 1))
        self.root = self._merge(low, rest)
        return node[0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, opening a bin only when none has room; sizes over ``capacity`` get a bin of their own."""
    tree, bins, placed = RoomTree(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, number = tree.take(sizes[i]) or (max(capacity, sizes[i]), bins)
        bins = max(bins, number + 1)
        placed[i] = number
        tree.add(room - sizes[i], number)
    return placed


def emptiest_first(sizes: list[int], shards: int) -> list[int]:
    """The bin of each size when, in falling order, each enters the emptiest of ``shards`` bins."""
    bins, placed = [(0, number) for number in range(shards)], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        filled, placed[i] = bins[0]
        heapq.heapreplace(bins, (filled + sizes[i], placed[i]))
    return placed


def deal(sizes: list[int], shards: int) -> list[int]:
    """Bins of nearly equal sums for ``sizes``; one above an even share of what is left gets a bin of its own."""
    order, left, alone = sorted(range(len(sizes)), key=lambda i: -sizes[i]), sum(sizes), 0
    while alone < min(len(sizes), shards - 1) and sizes[order[alone]] * (shards - alone) > left:
        left -= sizes[order[alone]]
        alone += 1
    rest = [sizes[i] for i in order[alone:]]

    def unevenness(placed: list[int]) -> int:
        sums = [0] * (shards - alone)
        for size, number in zip(rest, placed):
            sums[number] += size
        return max(sums) - min(sums)

    # A few large sizes can fill the tightest bins in pairs and leave other bins empty.
    best = min(pack_into(rest, shards - alone), emptiest_first(rest, shards - alone), key=unevenness)
    placed = [0] * len(sizes)
    for i, number in zip(order, [*range(alone), *(alone + number for number in best)]):
        placed[i] = number
    return placed


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """Bins for ``sizes`` at the smallest capacity, to one part in 100,000, that needs at most ``shards`` bins."""
    if not sizes:
        return []
    low, high = max(max(sizes), -(-sum(sizes) // shards)), max(sizes) + -(-sum(sizes) // shards)
    while max(best_fit_decreasing(sizes, low)) >= shards and high - low > max(1, low // 100_000):
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    placed = best_fit_decreasing(sizes, low)
    return placed if max(placed) < shards else best_fit_decreasing(sizes, high)


def shard_documents(docs: DataFrame, shards: int = 16, lots: int = LOTS) -> DataFrame:
    """Deal ``docs(doc_id, text)`` over ``shards`` of nearly equal bytes, equal texts together.

    Returns each row's ``doc_id``, ``size`` (UTF-8 bytes of the text plus one),
    ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard from 0 without
    gaps. A null text counts as empty. A group of equal texts larger than an even share
    fills a shard alone, and the others share out the rest evenly. Repeated rows and
    null ids each keep a row; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("text_key"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    large = sized.groupBy("text_key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") * lots > total).select("text_key", F.col("text_key").alias("lot"))
    # At most ``lots`` groups can be that large.
    dealt = sized.join(F.broadcast(large), "text_key", "left").withColumn("lot", F.coalesce("lot", F.pmod(F.xxhash64("text_key"), F.lit(lots)).cast("string")))
    sums = sorted(tuple(r) for r in dealt.groupBy("lot").agg(F.sum("size")).collect())
    placed = deal([size for _, size in sums], shards)
    shard_of = docs.sparkSession.createDataFrame([(lot, shard) for (lot, _), shard in zip(sums, placed)], "lot string, shard int")
    return number_within(dealt.join(F.broadcast(shard_of), "lot").select("doc_id", "size", "text_crc32", "shard"), "shard", "slot")
