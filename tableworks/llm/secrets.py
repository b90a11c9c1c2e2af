"""Secret scanning: known credential formats, and strings too random to be words.

Random strings are found by the Shannon entropy of a sliding window. As the window
moves by one character, the counts of the entering and the leaving character change by
one, and the entropy follows from these two changes alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableworks.llm.columns import let, matches

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds of credential in the order in which equal starts are listed: pattern, and what a match needs besides.
FORMATS = {
    "assign": (ASSIGNMENT, lambda found: F.length(F.regexp_extract(found, ASSIGNMENT, 2)) >= 12),
    "access": ("AKIA[A-Z0-9]+", lambda found: F.length(found) >= 18),
    "hex": ("[0-9a-f]{16,}", lambda found: F.lit(True)),
}
WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Unbroken strings long enough for a window that mix digits with letters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
# Bits per character from which a window counts as random, by character class; 20 random characters
# reach about 3.3 of 16 symbols and 4.1 of 64, and written words stay under 3.6.
LIMITS = {r"^[0-9a-fA-F]+$": 2.9, r"^[0-9a-z_=-]+$|^[0-9A-Z_=-]+$": 3.6, "": 3.8}
# Placeholders, counting sequences, long runs of one character and UUIDs are no secrets.
ALLOWED = (
    r"(?i)example|sample|placeholder|change_?me|your[_-]|dummy|redacted|0123456789|123456789|abcdefgh|(.)\1{5,}"
    r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
)


def random_part(token: Column) -> Column:
    """The part of ``token`` that random windows cover, as ``(first, last)`` window ends; last is 0 if there is none."""
    limit = F.lit(LIMITS[""])
    for pattern, bits in reversed([x for x in LIMITS.items() if x[0]]):
        limit = F.when(token.rlike(pattern), bits).otherwise(limit)
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    place = lambda chars, i: F.instr(F.lit(ALPHABET), F.get(chars, i)) - 1

    def scan(chars: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            def moved(at: Column) -> Column:
                enter, leave = at["enter"], at["leave"]
                # A character that leaves as an equal one enters changes nothing.
                gain = weight(F.get(state["counts"], enter) + 1) - weight(F.get(state["counts"], enter))
                loss = F.when(i >= WINDOW, weight(F.get(state["counts"], leave)) - weight(F.get(state["counts"], leave) - 1)).otherwise(0.0)
                total = state["total"] + F.when(enter.eqNullSafe(leave), 0.0).otherwise(gain - loss)
                counts = F.transform(state["counts"], lambda n, k: n + F.when(k == enter, 1).otherwise(0) - F.when(k == leave, 1).otherwise(0))
                hot = (i >= WINDOW - 1) & (math.log2(WINDOW) - total / WINDOW >= state["limit"])
                return F.struct(
                    counts.alias("counts"), total.alias("total"), state["limit"].alias("limit"),
                    F.when(hot & (state["last"] == 0), i + 1).otherwise(state["first"]).alias("first"), F.when(hot, i + 1).otherwise(state["last"]).alias("last"),
                )

            return let(F.struct(place(chars, i).alias("enter"), F.when(i >= WINDOW, place(chars, i - WINDOW)).alias("leave")), moved)

        start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), limit.cast("double").alias("limit"), F.lit(0).alias("first"), F.lit(0).alias("last"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))

    return let(F.split(token, ""), lambda c: scan(F.filter(c, lambda x: x != "")))


def spans(found: Column, kind: str, order: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each text of ``docs(doc_id, text)``, one row for each input row.

    ``formats`` and ``random`` hold spans ``(start, order, end, kind)`` in characters, end
    exclusive, sorted by start. ``formats`` has the known credential formats ``assign``,
    ``access`` and ``hex``; ``random`` has strings of high entropy (kind ``entropy``)
    that are on no allow-list and lie outside every known format. Null texts have none; other columns are
    ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    known = [
        F.when(text.rlike(pattern), spans(F.filter(matches(text, pattern), lambda m: valid(m["found"])), kind, order)).otherwise(none)
        for order, (kind, (pattern, valid)) in enumerate(FORMATS.items())
    ]
    tokens = F.filter(matches(text, CANDIDATE), lambda m: ~m["found"].rlike(ALLOWED))
    windows = F.transform(tokens, lambda m: let(random_part(m["found"]), lambda r: F.struct(
        (m["start"] + r["first"] - WINDOW).alias("start"), F.lit(len(FORMATS)).alias("order"), (m["start"] + r["last"]).alias("end"), F.lit("entropy").alias("kind"))))
    scanned = docs.select("doc_id", F.sort_array(F.concat(*known)).alias("formats"), F.when(text.rlike(CANDIDATE), windows).otherwise(none).alias("windows"))
    apart = F.filter("windows", lambda w: (w["end"] > w["start"] + WINDOW - 1) & ~F.exists("formats", lambda f: (f["start"] < w["end"]) & (w["start"] < f["end"])))
    return scanned.select("doc_id", "formats", F.sort_array(apart).alias("random"))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
