"""License scanning with ordered signature rules.

A rule is a regular expression over a text's words, with a label, a rank and a keyword.
Only rules whose keyword occurs in the text are tried. Where found places overlap, a
place inside another one of equal or better rank is dropped, so "GNU Lesser General
Public License version 3" is reported as that and not also as a plain GPL mention.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableworks.llm.columns import NON_WORD, NON_WORD_ANY_CASE, ascii_lower, let, located, matches, split_words

# Phrases whose every occurrence is counted, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Licenses by label: a regular expression for the name as lower-case words, and keywords of which every match contains one.
NAMES = {
    "afl": ("academic free license", "academic free"),
    "agpl": ("(?:gnu )?affero general public license|gnu agpl|agpl ?v?3", "affero", "agpl"),
    "apache": ("apache (?:software )?license|asl 2 0", "apache", "asl 2 0"),
    "artistic": ("(?:perl )?artistic license|clarified artistic license", "artistic"),
    "beerware": ("beer ?ware license", "beer"),
    "blueoak": ("blue oak model license", "blue oak"),
    "bsd": ("bsd (?:style )?license|berkeley software distribution license", "bsd", "berkeley software"),
    "bsd-2-clause": ("(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: license)?", "bsd"),
    "bsd-3-clause": ("(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: license)?", "bsd"),
    "bsd-4-clause": ("(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?", "bsd"),
    "bsl": ("boost software license", "boost"),
    "busl": ("business source license", "business source"),
    "cc-by": ("creative commons attribution(?! (?:non ?commercial|share ?alike|no deriv))|cc by(?! (?:nc|sa|nd))", "creative commons", "cc by"),
    "cc-by-nc": ("creative commons attribution non ?commercial(?! (?:share ?alike|no deriv))|cc by nc(?! (?:sa|nd))", "creative commons", "cc by nc"),
    "cc-by-nc-nd": ("creative commons attribution non ?commercial no ?deriv(?:ative)?s?|cc by nc nd", "creative commons", "cc by nc nd"),
    "cc-by-nc-sa": ("creative commons attribution non ?commercial share ?alike|cc by nc sa", "creative commons", "cc by nc sa"),
    "cc-by-nd": ("creative commons attribution no ?deriv(?:ative)?s?|cc by nd", "creative commons", "cc by nd"),
    "cc-by-sa": ("creative commons attribution share ?alike|cc by sa", "creative commons", "cc by sa"),
    "cc0": ("cc0|creative commons zero", "cc0", "creative commons zero"),
    "cddl": ("common development and distribution license|cddl", "common development", "cddl"),
    "cecill": ("cecill(?: [abc])?(?: free software license)?", "cecill"),
    "cpal": ("common public attribution license", "common public attribution"),
    "cpl": ("common public license", "common public license"),
    "ecl": ("educational community license", "educational community"),
    "elastic": ("elastic license", "elastic"),
    "epl": ("eclipse public license", "eclipse"),
    "eupl": ("european union public licen[cs]e|eupl", "european union public", "eupl"),
    "fdl": ("gnu free documentation license|gfdl", "free documentation", "gfdl"),
    "gpl": ("gnu general public license|gnu gpl|gpl ?v?[23]", "gnu general public", "gpl"),
    "hpnd": ("historical permission notice and disclaimer", "historical permission"),
    "isc": ("isc license|internet systems consortium license", "isc license", "internet systems"),
    "lgpl": ("gnu (?:lesser|library) general public license|gnu lgpl|lgpl ?v?[23]", "gnu lesser", "gnu library", "lgpl"),
    "lppl": ("latex project public license", "latex project"),
    "mit": ("mit license|expat license", "mit license", "expat license"),
    "mpl": ("mozilla public license|mpl ?v?2 0", "mozilla public", "mpl"),
    "ms-pl": ("microsoft public license", "microsoft public"),
    "ms-rl": ("microsoft reciprocal license", "microsoft reciprocal"),
    "ncsa": ("university of illinois ncsa open source license|ncsa open source license", "ncsa"),
    "odbl": ("open database license|odbl", "open database", "odbl"),
    "ofl": ("(?:sil )?open font license", "open font"),
    "osl": ("open software license", "open software license"),
    "php": ("php license", "php license"),
    "postgresql": ("postgresql license", "postgresql license"),
    "psf": ("python software foundation license|psf license", "python software foundation", "psf license"),
    "public-domain": ("(?:released|dedicated|placed) (?:in)?to the public domain|in the public domain", "public domain"),
    "qpl": ("q public license", "q public license"),
    "sspl": ("server side public license", "server side public"),
    "unlicense": ("the unlicense|free and unencumbered software released into the public domain", "unlicense", "free and unencumbered"),
    "upl": ("universal permissive license", "universal permissive"),
    "vim": ("vim license", "vim license"),
    "w3c": ("w3c software (?:notice and )?license", "w3c software"),
    "wtfpl": ("do what the fuck you want to public license|wtfpl", "do what the fuck", "wtfpl"),
    "zlib": ("zlib(?: libpng)? license", "zlib"),
    "zpl": ("zope public license", "zope"),
}
# Sentences of the license texts themselves, which carry no name.
SENTENCES = {
    "apache": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "zlib": "this software is provided as is without any express or implied warranty",
}
# SPDX identifiers by label, as lower-case words.
SPDX_IDS = {
    "afl": "afl [123] [012]", "agpl": "agpl [13] 0", "apache": "apache [12] [01]", "artistic": "artistic [12] 0", "beerware": "beerware", "blueoak": "blueoak 1 0 0",
    "bsd": "0bsd|bsd 1 clause", "bsd-2-clause": "bsd 2 clause", "bsd-3-clause": "bsd 3 clause", "bsd-4-clause": "bsd 4 clause", "bsl": "bsl 1 0", "busl": "busl 1 1",
    "cc-by": "cc by [1-4] [05]", "cc-by-nc": "cc by nc [1-4] [05]", "cc-by-nc-nd": "cc by nc nd [1-4] [05]", "cc-by-nc-sa": "cc by nc sa [1-4] [05]",
    "cc-by-nd": "cc by nd [1-4] [05]", "cc-by-sa": "cc by sa [1-4] [05]", "cc0": "cc0 1 0", "cddl": "cddl 1 [01]", "cecill": "cecill (?:[12] [01]|b|c)",
    "cpal": "cpal 1 0", "cpl": "cpl 1 0", "ecl": "ecl [12] 0", "elastic": "elastic 2 0", "epl": "epl [12] 0", "eupl": "eupl 1 [012]", "fdl": "gfdl 1 [123]",
    "gpl": "gpl [123] 0", "hpnd": "hpnd", "isc": "isc", "lgpl": "lgpl [23] [01]", "lppl": "lppl 1 (?:[012]|3a|3c)", "mit": "mit(?: 0)?", "mpl": "mpl [12] [01]",
    "ms-pl": "ms pl", "ms-rl": "ms rl", "ncsa": "ncsa", "odbl": "odbl 1 0", "ofl": "ofl 1 [01]", "osl": "osl [123] [01]", "php": "php 3 01?", "postgresql": "postgresql",
    "psf": "psf 2 0|python 2 0", "qpl": "qpl 1 0", "sspl": "sspl 1 0", "unlicense": "unlicense", "upl": "upl 1 0", "vim": "vim", "w3c": "w3c", "wtfpl": "wtfpl",
    "zlib": "zlib", "zpl": "zpl [12] [01]",
}
SPDX_TAG = "spdx license identifier"
VERSION = r"(?: (?:version|v) ?[0-9]+(?: [0-9]+)?| v?[0-9] 0| [0-9] [0-9])?"
# Ways to state a license, best first: words around the name, and how sure such a match is.
FORMS = [
    (r"spdx license identifier (?:{name})", "spdx", 1.0),
    (r"(?:licensed|released|distributed|available|published|redistribute it|covered) (?:and or modify it )?under (?:the )?(?:terms of )?(?:the |an? )?(?:{name})" + VERSION, "under", 0.95),
    (r"(?:license|licence|copying) (?:is )?(?:the )?(?:{name})" + VERSION, "licen", 0.8),
    (r"(?:{name})" + VERSION, "", 0.6),
]


def signature_rules() -> list[tuple[tuple[str, ...], list[tuple[int, str, str, str, float]]]]:
    """All rules by their keywords: rank (lower is better), label, regular expression, a second keyword, certainty."""
    rules = [((sentence,), [(0, label, sentence, sentence, 1.0)]) for label, sentence in SENTENCES.items()]
    rules.append(((SPDX_TAG,), [(1, label, f"{SPDX_TAG} (?:{name})", SPDX_TAG, 1.0) for label, name in SPDX_IDS.items()]))
    for label, (name, *keywords) in NAMES.items():
        rules.append((tuple(keywords), [(rank, label, form.format(name=name), word, sure) for rank, (form, word, sure) in enumerate(FORMS, 1)]))
    return rules


def count_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def whole_words(pattern: str) -> str:
    """``pattern`` where it matches whole words of `` w0 w1 ... `` (single spaces, also at the ends)."""
    return f" (?:{pattern})(?= )"


def find_licenses(docs: DataFrame) -> DataFrame:
    """License mentions in each text of ``docs(doc_id, text)``, one row for each input row.

    ``n_words``; ``phrases``: every place ``(start, end, label)`` of the fixed phrases, in
    words from 0; ``detections``: what the signature rules found ``(start, end, rank,
    label, score)`` after overlaps are resolved. Words are compared in ASCII lower case
    without punctuation. Null texts have no words; other columns are ignored.
    """

    def phrase_places(w: Column) -> Column:
        def labelled(phrase: str, label: str) -> Column:
            found = F.transform(matches(w, whole_words(phrase), count_spaces), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(label).alias("label")))
            return F.when(F.contains(w, F.lit(phrase)), found).otherwise(F.array().cast("array<struct<start:int,end:int,label:string>>"))

        return F.sort_array(F.concat(*[labelled(phrase, label) for phrase, label in PHRASES.items()]))

    def detected(w: Column) -> Column:
        has = lambda keyword: F.contains(w, F.lit(keyword))

        def tried(rank: int, label: str, pattern: str, context: str, score: float) -> Column:
            # Each pattern is a constant of its own, so that a task compiles it once and not for every text.
            whole = F.lit(whole_words(pattern))
            return F.struct(
                F.lit(rank).alias("rank"), F.lit(label).alias("label"), F.lit(score).alias("score"), whole.alias("pattern"),
                F.when(has(context), F.regexp_extract_all(w, whole, F.lit(0))).alias("found"),
            )

        by_keyword = [F.when(reduce(or_, map(has, keywords)), F.array(*[tried(*rule) for rule in rules])) for keywords, rules in signature_rules()]
        hits = F.filter(F.flatten(F.array_compact(F.array(*by_keyword))), lambda r: F.size(r["found"]) > 0)
        found = F.flatten(F.transform(hits, lambda r: F.transform(located(w, r["pattern"], r["found"], count_spaces), lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), r["rank"].alias("rank"), r["label"].alias("label"), r["score"].alias("score")))))
        longer = lambda a, b: (a["end"] - a["start"]) > (b["end"] - b["start"])
        within = lambda a, b: (b["start"] <= a["start"]) & (a["end"] <= b["end"]) & ((b["rank"] < a["rank"]) | ((b["rank"] == a["rank"]) & longer(b, a)))
        return let(F.array_distinct(found), lambda all_found: F.sort_array(F.filter(all_found, lambda a: ~F.exists(all_found, lambda b: within(a, b)))))

    # A license is named by one of these words, whatever its rule; anything but words may stand between two of them.
    hint = r"(?i)licen[cs]e|gpl|cc[-]by|cc0|creative|public[-]domain|copyright|permi|bsd|cddl|cecill|eupl|gfdl|mpl|odbl|wtfpl|asl|warranty".replace("[-]", NON_WORD_ANY_CASE)
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = F.concat(F.lit(" "), F.regexp_replace(ascii_lower(text), NON_WORD, " "), F.lit(" "))
    spaced = F.regexp_replace(spaced, "^  +|  +$", " ")
    both = let(spaced, lambda w: F.struct(phrase_places(w).alias("phrases"), detected(w).alias("detections")))
    scanned = docs.select("doc_id", F.size(split_words(text, NON_WORD_ANY_CASE)).cast("long").alias("n_words"), F.when(text.rlike(hint), both).alias("found"))
    return scanned.select(
        "doc_id", "n_words",
        F.coalesce("found.phrases", F.array().cast("array<struct<start:int,end:int,label:string>>")).alias("phrases"),
        F.coalesce("found.detections", F.array().cast("array<struct<start:int,end:int,rank:int,label:string,score:double>>")).alias("detections"),
    )
