"""Packing token sequences by a configuration linear program.

A configuration is a set of piece lengths that fit one sequence together. The linear
program asks how often to use each configuration so that every piece is covered by as
few sequences as possible. Its size depends on the number of lengths and not on that of
the documents. Multiplicative weights solve it: lengths covered least gain weight, and a
knapsack by dynamic programming finds the configurations of the greatest weight. The
counts are rounded down, and what remains is packed largest first.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tableworks.llm.numbering import number_within

END = (0).to_bytes(4, "little")
# Words whose ids a worker remembers before it starts afresh; about 250 MB.
REMEMBERED = 1_000_000
# Latin-1 letters, then perhaps ASCII characters of which the first is no letter.
LETTERS_FIRST = re.compile("([a-zß-öø-ÿ]+)([!-@\\[-`{-~][!-~]*)?")


class WordEncoder:
    """Token ids of texts, with the ids of words seen before remembered.

    For tokenizers that put text in lower case, drop white space, split letters from
    punctuation and mark the last token of each run with ``</w>``. Words then have the
    same ids wherever they stand, so each is only encoded once. Runs of plain letters
    need no normalisation and no splitting, which take half of the time, and are encoded
    many at once.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = Tokenizer.from_str(definition)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[n for token, n in vocabulary.items() if token.endswith("</w>")]] = True
        self.ids: dict[bytes, bytes] = {}
        self.runs: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        for text in texts:
            words = text.lower().split()
            if len(self.ids) > REMEMBERED:
                self.ids.clear()
                self.runs = {"": b""}
            new = set(words).difference(self.ids)
            if new:
                self.learn(list(new))
            yield b"".join(map(self.ids.__getitem__, words))

    def learn(self, words: list[bytes]) -> None:
        together, runs = b" ".join(words).decode(), self.runs
        parts = [m.groups("") if (m := LETTERS_FIRST.fullmatch(low)) else ("", text) for text, low in zip(together.split(" "), together.lower().split(" "))]
        letters = list({first for first, _ in parts}.difference(runs))
        if letters:
            found = np.array(self.letters.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
            data, start = found.tobytes(), 0
            for run, stop in zip(letters, (4 * np.flatnonzero(self.is_last[found]) + 4).tolist(), strict=True):
                runs[run] = data[start:stop]
                start = stop
        rest = list({last for _, last in parts}.difference(runs))
        for run, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False) if rest else []):
            runs[run] = array("I", found.ids).tobytes()
        self.ids.update(zip(words, [runs[first] + runs[last] for first, last in parts]))


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, keep_ids: bool) -> DataFrame:
    """``docs`` as token pieces of at most ``capacity``: ``doc_id, piece, start, length, ids_crc32`` and perhaps ``ids``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for batch in batches:
            rows = []
            texts = (t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist())
            for n, ids in enumerate(encode(texts)):
                ids += END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((n, piece, at // 4, len(part) // 4, zlib.crc32(part), *[part] * keep_ids))
            row, piece, *numbers = zip(*rows) if rows else [()] * (len(names))
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [batch.column("doc_id").take(pa.array(row, pa.int64()))]
            yield pa.record_batch(columns + [pa.array(c, k) for c, k in zip([piece, *numbers], kinds)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def heaviest(weights: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: for every room up to ``capacity`` the greatest weight, and the length to put in first (0: none)."""
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        total = weights[1 : room + 1] + best[room - 1 :: -1][:room]
        k = int(total.argmax())
        best[room], first[room] = (total[k], k + 1) if total[k] > best[room - 1] else (best[room - 1], first[room - 1])
    return best, first


def solve_configurations(counts: np.ndarray, capacity: int, rounds: int = 60, near: float = 0.0005, rate: float = 4.0) -> dict[tuple[int, ...], float]:
    """Approximate solution of the configuration linear program: how often to use each configuration.

    ``counts[n]`` is the number of pieces of length n. Each round takes all configurations
    within ``near`` of the greatest weight, one for each length as its first piece.
    """
    there = np.flatnonzero(counts)
    covered, uses = np.zeros(capacity + 1), Counter()
    for _ in range(rounds):
        weights = np.zeros(capacity + 1)
        # A length's weight is its share of a sequence, raised while it is covered less than others.
        weights[there] = there / capacity * np.exp(-rate * (covered[there] - covered[there].mean()).clip(-1, 1) / 4)
        best, first = heaviest(weights, capacity)
        for length in there[weights[there] + best[capacity - there] >= (1 - near) * best[capacity]]:
            parts, room = [int(length)], capacity - int(length)
            while room and first[room]:
                parts.append(int(first[room]))
                room -= int(first[room])
            often = min(counts[n] / k for n, k in Counter(parts).items()) / rounds
            uses[tuple(sorted(parts, reverse=True))] += often
            for n in parts:
                covered[n] += often / counts[n]
    return dict(uses)


def pack_lengths(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations with whole numbers of uses that hold exactly ``counts[n]`` pieces of each length n."""
    left, plan = counts.astype(np.int64).copy(), []

    def use(parts: tuple[int, ...], most: int) -> None:
        often = min(most, *(int(left[n]) // k for n, k in Counter(parts).items()))
        if often > 0:
            plan.append((parts, often))
            for n in parts:
                left[n] -= often

    use((capacity,), int(left[capacity]))
    if left.any():
        for parts, often in sorted(solve_configurations(left, capacity).items(), key=lambda x: (capacity - sum(x[0]), -x[1])):
            use(parts, int(often))
    there = [int(n) for n in np.flatnonzero(left)]
    while there:
        parts, room, own = [], capacity, Counter()
        at = len(there)
        while at:
            n = there[at - 1]
            if own[n] < left[n]:
                parts.append(n)
                own[n] += 1
                room -= n
                at = bisect_right(there, room)
            else:
                at -= 1
        use(tuple(parts), int(left[parts[0]]))
        there = [n for n in there if left[n]]
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Pack all ``docs(doc_id, text)`` into few sequences of at most ``capacity`` tokens.

    A document is its token ids and one id 0; longer ones are cut every ``capacity``
    tokens. Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, its ``sequence_id`` and ``offset`` there, and the
    ids themselves (little-endian, 32 bits) if ``keep_ids``. Null texts count as empty and
    hold the end id alone; repeated rows are packed each. ``tokenizer_file`` must describe
    a tokenizer that drops white space. Other columns are ignored.
    """
    pieces = number_within(tokenized_pieces(docs, tokenizer_file, capacity, keep_ids), "length", "nth").checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n

    # Where each length's pieces go: from piece number ``first`` on, ``times`` to a sequence.
    places, used, sequences = [], Counter(), 0
    for parts, often in pack_lengths(counts, capacity):
        offset = 0
        for length, times in sorted(Counter(parts).items(), reverse=True):
            places.append((length, used[length], times, sequences, offset))
            used[length] += times * often
            offset += times * length
        sequences += often
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    starts = (table[:, 0] << 48) + table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            _, first, times, sequence, offset = table[np.searchsorted(starts, (length << 48) + nth, "right") - 1].T
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "nth"]
            names = [n for n in batch.schema.names if n != "nth"]
            yield pa.record_batch([*columns, pa.array(sequence + (nth - first) // times), pa.array(offset + (nth - first) % times * length)], [*names, "sequence_id", "offset"])

    schema = ", ".join(f"{n} {k}" for n, k in pieces.drop("nth").dtypes)
    return pieces.mapInArrow(run, f"{schema}, sequence_id long, offset long")
