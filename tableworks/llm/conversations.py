"""Repair of the turn structure of conversations.

A conversation should be an optional system message followed by pairs of a user and an
assistant message. The cheapest edits that make it so are found by the Viterbi algorithm
over four states. A state's best edits are a path in a tree of back pointers, whose nodes
count their uses. As soon as the paths of all states share an ancestor, the edits up to it
are final and leave memory, so a conversation of any length streams through one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

BLANK = "\x20\x09\x0a\x0b\x0c\x0d"
FULL_NAMES = {"s": "system", "u": "user", "a": "assistant"}
# What has been said so far: nothing, the system message, a user message without answer, whole pairs.
START, SYSTEM, USER, ANSWERED = range(4)
ACCEPTED = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ANSWERED, "u"): USER, (USER, "a"): ANSWERED}
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
# Any state can do what any other can after one deletion and one insertion at most, so one that costs more is lost.
HOPELESS = DELETE + INSERT


def moves(initial: str, must_go: bool) -> list[tuple[int, int, int, tuple[tuple[str, str], ...]]]:
    """The ways to treat a message: state before and after, cost, and edits as (letter, role initial).

    At most one message is inserted before it; two would lead to what is possible without them.
    """
    found = []
    for before in range(4):
        missing = "a" if before == USER else "u"
        for state, cost, edits in ((before, 0, ()), (ACCEPTED[before, missing], INSERT, (("I", missing),))):
            found.append((before, state, cost + DELETE, (*edits, ("D", ""))))
            for role in "" if must_go else "sua":
                if (state, role) in ACCEPTED and (role == initial or role != "s"):
                    letter, price = ("K", KEEP) if role == initial else ("R", REROLE)
                    found.append((before, ACCEPTED[state, role], cost + price, (*edits, (letter, role))))
    return found


MOVES = {(initial, must_go): moves(initial, must_go) for initial in ("s", "u", "a", "") for must_go in (False, True)}
ENDINGS = {START: (0, ()), ANSWERED: (0, ()), USER: (INSERT, (("I", "a"),)), SYSTEM: (2 * INSERT, (("I", "u"), ("I", "a")))}


class Edit:
    """One edit and the one before it; ``uses`` counts the edits and states that build on it."""

    __slots__ = ("before", "depth", "letter", "role", "text", "uses")

    def __init__(self, before: Edit | None, letter: str, role: str, text: str) -> None:
        self.before, self.letter, self.role, self.text, self.uses = before, letter, role, text, 0
        self.depth = before.depth + 1 if before else 0
        if before:
            before.uses += 1


def earlier(a: tuple[Edit, tuple], b: tuple[Edit, tuple]) -> bool:
    """Whether path ``a`` spells an earlier string than ``b``: the letters since their last common edit."""
    (x, more_x), (y, more_y) = a, b
    own_x, own_y = [e[0] for e in reversed(more_x)], [e[0] for e in reversed(more_y)]
    while x is not y:
        if x.depth >= y.depth:
            own_x.append(x.letter)
            x = x.before
        else:
            own_y.append(y.letter)
            y = y.before
    return own_x[::-1] < own_y[::-1]


class Repair:
    """The cheapest repair of one conversation; ``emit(letter, role, text)`` gets each edit once it is final."""

    def __init__(self, emit: Callable[[str, str, str], None]) -> None:
        self.emit = emit
        self.final = Edit(None, "", "", "")  # everything up to here has left memory
        self.best = {START: (0, self.final)}
        self.final.uses = 1

    def _choose(self, ways: list[tuple[int, int, int, tuple]]) -> dict[int, tuple[int, Edit, tuple]]:
        chosen: dict[int, tuple[int, Edit, tuple]] = {}
        for before, after, cost, edits in ways:
            if before in self.best:
                so_far, path = self.best[before]
                old = chosen.get(after)
                if old is None or so_far + cost < old[0] or (so_far + cost == old[0] and earlier((path, edits), old[1:])):
                    chosen[after] = (so_far + cost, path, edits)
        least = min(way[0] for way in chosen.values())
        return {state: way for state, way in chosen.items() if way[0] <= least + HOPELESS}

    def _advance(self, chosen: dict[int, tuple[int, Edit, tuple]], role: str, text: str) -> None:
        before, self.best = self.best, {}
        for state, (cost, path, edits) in chosen.items():
            for letter, initial in edits:
                kept = letter == "K"
                path = Edit(path, letter, role if kept else FULL_NAMES.get(initial, ""), text if letter in "KR" else "")
            path.uses += 1
            self.best[state] = (cost, path)
        for _, path in before.values():
            path.uses -= 1
            while not path.uses and path is not self.final:
                path = path.before
                path.uses -= 1
        if self.final.uses == 1:
            self._settle()

    def _settle(self) -> None:
        """Emit the edits that all states share."""
        path = next(iter(self.best.values()))[1]
        trail = []
        while path is not self.final:
            trail.append(path)
            path = path.before
        while trail and self.final.uses == 1:
            self.final = trail.pop()
            self.final.before = None
            self.emit(self.final.letter, self.final.role, self.final.text)

    def add(self, role: str, text: str, must_go: bool, extra: int) -> None:
        """Take the next message; one that stays costs ``extra`` more."""
        initial = role[:1] if role[:1] in FULL_NAMES else ""
        ways = MOVES[initial, must_go]
        if extra:
            ways = [(before, after, cost + (edits[-1][0] != "D") * extra, edits) for before, after, cost, edits in ways]
        self._advance(self._choose(ways), role, text)

    def finish(self) -> int:
        """End the conversation; returns the cost of all edits."""
        chosen = self._choose([(state, 0, cost, edits) for state, (cost, edits) in ENDINGS.items()])
        self._advance(chosen, "", "")
        return self.best[0][0]


class Conversation:
    """What is known of one conversation while its messages stream by."""

    def __init__(self, keep_rows: bool) -> None:
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first_turn = self.last_turn = self.last_role = None
        self.turns = 0
        self.audit: list[str] = []
        self.digest, self.said = hashlib.sha256(), 0
        self.rows: list[tuple[int, str, str, str]] | None = [] if keep_rows else None
        self.repair = Repair(self._final)

    def _final(self, letter: str, role: str, text: str) -> None:
        if self.rows is not None:
            self.rows.append((self.said, letter, role, text) if letter != "D" else (None, letter, None, None))
        else:
            self.audit.append(letter)
        if letter != "D":
            self.digest.update(f"{chr(10) if self.said else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.said += 1

    def add(self, turn: int | None, role: str | None, text: str | None, seen: bool) -> None:
        role, text = role or "", text or ""
        if turn is not None and turn != self.last_turn:
            self.first_turn, self.last_turn, self.turns = turn if self.first_turn is None else self.first_turn, turn, self.turns + 1
        if self.last_role is not None and self.last_role[:1] + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_role = role
        said = text.rstrip(BLANK)
        fault = "blank" if not said else "duplicate" if seen else "truncated" if said[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        self.repair.add(role, text, fault in ("blank", "duplicate"), int(fault == "truncated"))

    def finish(self) -> dict[str, object]:
        cost = self.repair.finish()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def in_order(rows: DataFrame, place: Column | None) -> DataFrame:
    """The messages of each conversation in order within one task, as ``(conv_id, turn, role, text, mark)``.

    A row with ``mark`` set has no message; it says that the next one is the first with its
    role and text. These firsts are aggregated, so that no task needs to remember a whole
    conversation and often repeated messages do not meet in one task.
    """
    role = F.coalesce("role", F.lit(""))
    keyed = rows.select("conv_id", "turn", (place if place is not None else F.lit(0)).alias("place"), "role", "text").withColumn(
        "said", F.sha2(F.concat_ws(":", F.length(role), role, F.coalesce("text", F.lit(""))), 256))
    firsts = keyed.groupBy("conv_id", "said").agg(F.min(F.struct("turn", "place")).alias("first"))
    marks = firsts.select("conv_id", "first.turn", "first.place", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "said", F.lit(True).alias("mark"))
    both = keyed.withColumn("mark", F.lit(False)).unionByName(marks)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "place", "said", F.desc("mark")).select("conv_id", "turn", "role", "text", "mark")


def stream(batches: Iterator[pa.RecordBatch], keep_rows: bool) -> Iterator[tuple[object, Conversation, bool]]:
    """Each conversation after every batch that it has messages in, and whether it has ended."""
    name, talk, seen = None, None, True
    for batch in batches:
        for conv_id, turn, role, text, mark in zip(*(c.to_pylist() for c in batch.columns)):
            if talk is None or conv_id != name:
                if talk is not None:
                    yield name, talk, True
                name, talk = conv_id, Conversation(keep_rows)
            if mark:
                seen = False
            else:
                talk.add(turn, role, text, seen)
                seen = True
        if talk is not None:
            yield name, talk, False
    if talk is not None:
        yield name, talk, True


def audit_conversations(messages: DataFrame, place: Column | None = None) -> DataFrame:
    """What is wrong with each conversation of ``messages(conv_id, turn, role, text)``, and its cheapest repair.

    One row for each ``conv_id``: ``gaps`` (missing turn numbers), ``blank``, ``duplicate``
    and ``truncated`` messages (each counts once, by the first that applies), ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit`` of the repair
    (K keep, R change the role, D delete, I insert an empty message; the alphabetically first
    of equally cheap ones) and ``repaired_sha256`` over its lines ``role:text``.

    Messages are ordered by turn, null turns first, and then by ``place``. Null texts and
    roles count as empty. Rows with a null ``conv_id`` form one conversation. Repeated rows
    are duplicates. Other columns are ignored, and an empty table has no conversations.
    """
    kind = messages.schema["conv_id"].dataType
    ids = to_arrow_type(kind)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([(c, pa.int64()) for c in counts] + [("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, done = [], []
        for name, talk, ended in stream(batches, keep_rows=False):
            if ended:
                names.append(name)
                done.append(talk.finish())
            if len(done) >= 10_000 or (not ended and done):
                yield pa.RecordBatch.from_pylist(done, schema).add_column(0, "conv_id", pa.array(names, ids))
                names, done = [], []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema).add_column(0, "conv_id", pa.array(names, ids))

    return in_order(messages, place).mapInArrow(run, f"conv_id {kind.simpleString()}, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string")


def repair_conversations(messages: DataFrame, place: Column | None = None) -> DataFrame:
    """The repaired conversations of ``messages`` as ``(conv_id, turn, role, text, edit)``, turns numbered from 0.

    ``edit`` is K, R or I; see ``audit_conversations`` for these, for the order and for odd rows.
    """
    kind = messages.schema["conv_id"].dataType
    ids = to_arrow_type(kind)
    names = ["turn", "edit", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, talk, ended in stream(batches, keep_rows=True):
            if ended:
                talk.finish()
            rows = [r for r in talk.rows if r[1] != "D"]
            talk.rows.clear()
            if rows:
                columns = [pa.array(c, pa.string() if i else pa.int64()) for i, c in enumerate(zip(*rows))]
                yield pa.record_batch([pa.array([name] * len(rows), ids), *columns], ["conv_id", *names])

    return in_order(messages, place).mapInArrow(run, f"conv_id {kind.simpleString()}, turn long, edit string, role string, text string")
