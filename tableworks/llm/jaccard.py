"""Near-copies by the Jaccard similarity of their word shingles, found by a grouped prefix join.

Similar sets share one of their rarest shingles, so only these, a set's prefix, are
joined. Steps, each over all documents:

1. Equal sets count once. Of each, a sketch of its smallest hashes tells whether enough of
   it recurs anywhere; most texts end here.
2. The rest are ordered by how many sets have each shingle. Sets with more unique shingles
   than a partner may lack have no partner.
3. Sets of one size and prefix form a group. Pairs of groups that share a prefix shingle
   are filtered by size and position, then expanded to their members and verified.
4. A shingle that many sets have in their prefix would make too many pairs. These sets are
   compared in blocks that go on from one similar set to the next and leave a tree of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableworks.llm.passages import run_hashes, word_hashes
from tableworks.operators.graph import connected_components
from tableworks.session import new_output_dir

# Prefix shingles that more sets have are compared in blocks, which hold about so many shingles.
CROWD = 32
BLOCK_SHINGLES = 1_000_000
# Bits of the parity sketch: two sets differ in at least as many elements as their sketches in bits.
PARITY_BITS = 512


def written(df: DataFrame) -> DataFrame:
    path = new_output_dir(df.sparkSession, "similar")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles in ASCII lower case; fewer words make one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.unique(run_hashes(word_hashes(words), min(size, len(words)))).view(np.int64) if words else np.empty(0, np.int64)


def spare(size: int, percent: int) -> int:
    """How many elements of a set a similar one may lack."""
    return size - -(-size * percent // 100)


def parity(hashes: np.ndarray) -> np.ndarray:
    odd = np.bincount(hashes.view(np.uint64) % np.uint64(PARITY_BITS), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``docs(doc_id, text)`` as ``(doc_id, n, set_key, low)``: the set's size, digest and smallest hashes."""
    schema = pa.schema([("n", pa.int64()), ("set_key", pa.binary()), ("low", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                own = shingle_set(text.as_py(), size)
                key = xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None
                rows.append((len(own), key, own.view(np.uint64)[: 2 * (spare(len(own), percent) + 1)]))
            # Sorted as unsigned numbers, so the first ones are the smallest.
            columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2].view(np.int64) for r in rows], schema.field("low").type)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", *schema.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, set_key binary, low array<long>")


def recurring(sets: DataFrame, shingles: str) -> DataFrame:
    """``(number, shingle, sets)`` for each element of the array ``shingles`` that several sets have."""
    each = sets.select("number", F.explode(shingles).alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    return each.join(often, "shingle")


def whole_sets(found: DataFrame, size: int) -> DataFrame:
    """``found(number, set_key, text)`` as ``(number, n, hashes, parity)``, without texts that have another set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, key, text in zip(*(batch.column(c) for c in ("number", "set_key", "text"))):
                own = shingle_set(text.as_py(), size)
                if xxhash.xxh3_128_digest(own.tobytes()) == key.as_py():
                    rows.append((number.as_py(), len(own), np.sort(own), parity(own)))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)], ["number", "n", "hashes", "parity"])

    return found.select("number", "set_key", "text").mapInArrow(run, "number long, n long, hashes array<long>, parity array<long>")


def most_apart(a: Column, b: Column, percent: int) -> Column:
    """In how many elements similar sets of sizes ``a`` and ``b`` may differ."""
    return F.floor((100 - percent) * (a + b) / (100 + percent))


def similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def verified_pairs(sets: DataFrame, members: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share a prefix shingle of ``postings(shingle, at, grp, n)``, through pairs of groups."""
    side = lambda x: postings.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("at", "grp", "n")])
    shared = side("a").join(side("b"), "shingle").where("grp_a < grp_b")
    possible = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    pairs = shared.where(similar(possible, F.col("n_a"), F.col("n_b"), percent)).select("grp_a", "grp_b").distinct()
    alone = postings.select(F.col("grp").alias("grp_a"), F.col("grp").alias("grp_b")).distinct()
    member = lambda x: members.select(*[F.col(c).alias(f"{c}_{x}") for c in ("grp", "number", "n", "parity")])
    apart = sum(F.bit_count(F.get("parity_a", F.lit(i)).bitwiseXOR(F.get("parity_b", F.lit(i)))) for i in range(PARITY_BITS // 64))
    expanded = pairs.unionByName(alone).join(member("a"), "grp_a").join(member("b"), "grp_b").where((F.col("grp_a") != F.col("grp_b")) | (F.col("number_a") < F.col("number_b")))
    close = expanded.where(apart <= most_apart(F.col("n_a"), F.col("n_b"), percent)).select("number_a", "number_b", "n_a", "n_b")
    whole = lambda x: sets.select(F.col("number").alias(f"number_{x}"), F.col("hashes").alias(f"hashes_{x}"))
    common = F.size(F.array_intersect("hashes_a", "hashes_b"))
    checked = close.join(whole("a"), "number_a").join(whole("b"), "number_b").where(similar(common, F.col("n_a"), F.col("n_b"), percent))
    return checked.select(F.col("number_a").alias("a"), F.col("number_b").alias("b"))


def tree_links(hashes: list[np.ndarray], sketch: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between similar sets by position, one fewer than the sets of each component."""
    sizes, rest = np.array([len(h) for h in hashes]), np.arange(len(hashes))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(sketch[rest] ^ sketch[at]).sum(axis=1) <= (100 - percent) * (sizes[rest] + sizes[at]) // (100 + percent)
            near &= 100 * np.minimum(sizes[rest], sizes[at]) >= percent * np.maximum(sizes[rest], sizes[at])
            maybe = np.flatnonzero(near)
            if len(maybe):
                every = np.concatenate([hashes[i] for i in rest[maybe]])
                own = hashes[at]
                has = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
                common = np.add.reduceat(has, np.cumsum(sizes[rest[maybe]]) - sizes[rest[maybe]], dtype=np.int64)
                near[maybe] = 100 * common >= percent * (sizes[rest[maybe]] + sizes[at] - common)
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                yield from ((int(at), int(i)) for i in found)


def crowded_links(sets: DataFrame, members: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share a crowded prefix shingle of ``postings(shingle, grp, first)``.

    Sets meet under the smallest set that has the shingle in its prefix. It is mostly the
    same one for all shingles of a family of copies, so a set is sent to few places.
    """
    heads = postings.groupBy("shingle").agg(F.min("first").alias("head"))
    places = postings.join(heads, "shingle").select("head", "grp").distinct().join(members.select("grp", "number", "n"), "grp").select("head", "number", "n").distinct()
    blocks = places.groupBy("head").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = (
        places.join(blocks, "head")
        .withColumn("own", F.pmod(F.xxhash64("number"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("head", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "number")
        .join(sets.select("number", "hashes", "parity"), "number")
    )

    def run(block: pa.Table) -> pa.Table:
        number = block["number"].to_numpy()
        hashes = [h.values.to_numpy() for h in block["hashes"]]
        sketch = np.array([p.values.to_numpy() for p in block["parity"]]).view(np.uint64)
        links = np.array(list(tree_links(hashes, sketch, percent)), np.int64).reshape(-1, 2)
        return pa.table({"a": number[links[:, 0]], "b": number[links[:, 1]]})

    return dealt.groupBy("head", "low", "high").applyInArrow(run, "a long, b long")


def group_similar(docs: DataFrame, shingle: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents whose sets of word shingles have a Jaccard similarity of ``percent`` and more.

    Returns one row for each row of ``docs(doc_id, text)``: ``doc_id``, ``n_shingles`` (the
    set's size) and ``component_id``, the smallest ``doc_id`` reachable over links. A text of
    fewer words than ``shingle`` has all its words as its one shingle; null texts and texts
    without words have none and are linked with nothing. Rows with a null id join the
    component of an equal set if there is one, and link nothing else. Repeated ids and other
    columns do no harm. ``percent`` is from 50 to 100.
    """
    marked = written(sketches(docs, shingle, percent))
    firsts = marked.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("low").alias("low"))
    firsts = written(firsts.withColumn("number", F.monotonically_increasing_id()))

    # The sketches of two similar sets share as many hashes as the smaller one's size demands.
    smallest = F.ceil(F.col("n") * percent / 100)
    needed = F.least(smallest - F.ceil(smallest * percent / 100) + 2, smallest)
    shared = recurring(firsts, "low").groupBy("number").agg(F.count("*").alias("shared"))
    suspects = firsts.drop("low").join(shared, "number").where(F.col("shared") >= needed)
    texts = suspects.select("number", "set_key", "first_id").join(docs.select("doc_id", "text"), F.col("first_id") == F.col("doc_id"))
    sets = written(whole_sets(texts, shingle).dropDuplicates(["number"]))

    ordered = recurring(sets, "hashes").groupBy("number").agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("often"))
    unique = F.col("n") - F.size("often")
    length = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - unique
    prefixes = sets.select("number", "n", "parity").join(ordered, "number").where(length > 0).select(
        "number", "n", "parity", unique.alias("unique"), F.slice("often.shingle", F.lit(1), length.cast("int")).alias("prefix"))
    members = written(prefixes.withColumn("grp", F.sha2(F.concat_ws(",", "n", "unique", F.col("prefix").cast("array<string>")), 256)))
    groups = members.groupBy("grp").agg(F.first("n").alias("n"), F.first("unique").alias("unique"), F.first("prefix").alias("prefix"), F.min("number").alias("first"), F.count("*").alias("members"))
    postings = groups.select("grp", "n", "unique", "first", "members", F.posexplode("prefix").alias("at", "shingle")).withColumn("at", F.col("at") + F.col("unique"))
    crowds = postings.groupBy("shingle").agg((F.sum("members") > CROWD).alias("crowded"))
    postings = written(postings.join(crowds, "shingle"))

    pairs = verified_pairs(sets, members, postings.where("NOT crowded"), percent)
    links = pairs.unionByName(crowded_links(sets, members, postings.where("crowded"), percent))
    roots = connected_components(links).withColumnRenamed("node", "number")
    placed = written(firsts.select("set_key", "number", "first_id").join(roots, "number", "left").withColumn("root", F.coalesce("root", "number")))
    ids = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = marked.select("doc_id", F.col("n").alias("n_shingles"), "set_key").join(placed.join(ids, "root").select("set_key", "component_id"), "set_key", "left")
    return known.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
