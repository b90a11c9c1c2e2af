"""SimHash near-duplicates, found by the generalised pigeonhole principle.

A text's 64-bit fingerprint has each bit that over half of its word shingles' hashes
have. To find all fingerprints within ``distance`` bits, the 64 bits are split into
parts, each with a threshold of its own. If the thresholds plus one add up to
``distance`` plus one, two close fingerprints are within the threshold of at least one
part. Bits that tend to agree share a part, and dynamic programming spends the
thresholds where the fewest candidates are expected. Only fingerprints that agree there
are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, exp, lgamma

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.operators.graph import connected_components
from tableworks.session import shared_dir

BITS = 64
SEED = 42
# A key's fingerprints are compared in blocks of about this many, whatever their number.
BLOCK = 4096
# Above this many fingerprints of one key, links form a tree and not all pairs.
SMALL = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles in ASCII lower case; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64, len(grams))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs(doc_id, text)`` as ``(doc_id, fp)``; ``fp`` holds the 64 bits as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp long")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have bits i and j both set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch.column("fp").to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pa.record_batch([pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(total.ravel(), n).astype(np.int64))], ["cell", "n"])

    cells = prints.select("fp").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        flat[cell] = n
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def close_share(bits: list[int], radius: int, n: int, both: np.ndarray) -> float:
    """Estimated share of pairs that differ in at most ``radius`` of ``bits``.

    The number of differing bits has its exact mean and variance, correlations included,
    and is taken to follow the beta-binomial distribution that has them.
    """
    p11 = both[np.ix_(bits, bits)] / n
    one = np.diag(p11)
    p10 = one[:, None] - p11
    p00 = 1 - one[:, None] - one[None, :] + p11
    differ = 2 * (p11 * p00 + p10 * p10.T)
    mean, width = float(np.diag(differ).sum()), len(bits)
    share = min(max(mean / width, 1e-6), 1 - 1e-6)
    variance = float(differ.sum()) - mean**2
    plain = width * share * (1 - share)
    if variance <= plain * 1.001:
        return sum(comb(width, k) * share**k * (1 - share) ** (width - k) for k in range(radius + 1))
    spread = min((variance / plain - 1) / (width - 1), 0.999)
    a, b = share * (1 / spread - 1), (1 - share) * (1 / spread - 1)
    beta = lambda x, y: lgamma(x) + lgamma(y) - lgamma(x + y)
    return sum(comb(width, k) * exp(beta(k + a, width - k + b) - beta(a, b)) for k in range(radius + 1))


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the 64 bits with their thresholds, by least expected work; parts that need no search are left out."""
    if n == 0:
        return []
    one = np.diag(both) / n
    spread = np.sqrt(np.maximum(one * (1 - one), 1e-9))
    alike = np.abs((both / n - np.outer(one, one)) / np.outer(spread, spread))
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for count in range(2, distance + 2):
        left, parts = set(range(BITS)), []
        for k in range(count):
            part = [min(left)]
            left.discard(part[0])
            while len(part) < (BITS * (k + 1)) // count - (BITS * k) // count:
                nearest = max(sorted(left), key=lambda b: alike[b, part].sum())
                part.append(nearest)
                left.discard(nearest)
            parts.append(part)
        # cheapest[s]: least cost of the parts so far if their thresholds plus one add up to s
        cheapest: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for part in parts:
            cost = [0.0] + [n * sum(comb(len(part) // 2, i) for i in range(r + 1)) + n * n / 2 * close_share(part, r, n, both) for r in range(distance + 1)]
            step: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for s, (so_far, chosen) in cheapest.items():
                for t in range(distance + 2 - s):
                    if s + t not in step or so_far + cost[t] < step[s + t][0]:
                        step[s + t] = (so_far + cost[t], chosen + [(part, t - 1)] * (t > 0))
            cheapest = step
        best = min(best, cheapest[distance + 1], key=lambda x: x[0])
    return best[1]


def keyed(prints: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """Each fingerprint under its keys ``(key, fp)``: every part's value with up to its threshold of set bits cleared.

    Two values within the threshold of each other share the key that has the bits set in both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy()
            bits = np.unpackbits(fp.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int64)
            for number, (part, radius) in enumerate(parts):
                places = np.int64(1) << np.arange(len(part))
                value = bits[:, part] @ places + (np.int64(number) << 40)
                for cleared in range(radius + 1):
                    for which in combinations(range(len(part)), cleared):
                        has = bits[:, [part[i] for i in which]].all(axis=1)
                        yield pa.record_batch([pa.array(value[has] - sum(places[i] for i in which)), pa.array(fp[has])], ["key", "fp"])

    return prints.select("fp").mapInArrow(run, "key long, fp long")


def tree_links(fp: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join whatever close pairs join, one fewer than the fingerprints of each component."""
    rest = fp
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                yield np.full(len(found), at), found


def close_links(keys: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between fingerprints of a common key that differ in at most ``distance`` bits.

    Keys with many fingerprints are cut into blocks, and every pair of blocks is compared
    on its own, so no task holds more than two blocks.
    """
    crowded = keys.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    dealt = (
        keys.join(crowded, "key", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("fp"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp")
    )

    def compare(group: np.ndarray, fp: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        sizes = np.diff(np.append(starts, len(fp)))
        links = []
        for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
            links += tree_links(fp[start : start + size], distance)
        small = np.repeat(sizes <= SMALL, sizes)
        fp, group = fp[small], group[small]
        for step in range(1, SMALL):
            near = (group[step:] == group[:-step]) & (np.bitwise_count(fp[step:] ^ fp[:-step]) <= distance)
            links.append((fp[:-step][near], fp[step:][near]))
        if links:
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_group, held_fp = np.empty((0, 3), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy().astype(np.int64) for c in ("key", "low", "high")])
            held_group = np.concatenate([held_group, rows])
            held_fp = np.concatenate([held_fp, batch.column("fp").to_numpy().view(np.uint64)])
            number = np.append(0, np.cumsum((held_group[1:] != held_group[:-1]).any(axis=1)))[: len(held_fp)]
            open_at = np.searchsorted(number, number[-1]) if len(number) else 0  # the last group may go on
            if open_at:
                yield from compare(number[:open_at], held_fp[:open_at])
                held_group, held_fp = held_group[open_at:], held_fp[open_at:]
        if len(held_fp):
            yield from compare(np.zeros(len(held_fp), np.int64), held_fp)

    return dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(run, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and group of each row of ``docs(doc_id, text)``: ``doc_id``, ``fp``, ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts without words, null
    ones included, have fingerprint zero and are linked like any other. Null ids keep
    their row and are never a component's id unless it has no other. Other columns are ignored.
    """
    spark = docs.sparkSession
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    marked = fingerprints(docs, shingle).checkpoint()
    # Copies share a fingerprint, so each one counts once from here on.
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = close_links(keyed(firsts, plan_parts(*bit_counts(firsts), distance)), distance)
    roots = connected_components(links).withColumnsRenamed({"node": "fp"})
    placed = firsts.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root")).checkpoint()
    ids = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(ids, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one of the smallest ``doc_id``.

    Rows without an id stay if a group has only such rows.
    """
    groups = group_near_duplicates(docs, shingle, distance)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id")).distinct()
    named = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.md5("text")), F.lit("none")).alias("name"))
    kept = named.join(first, F.col("row.doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    return kept.dropDuplicates(["name"]).select("row.*")
