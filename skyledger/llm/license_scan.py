"""License scans: notice phrases and identifier tags found in one pass, expressions evaluated.

An Aho-Corasick automaton finds all notice phrases and the identifier tag in
each text. The expression behind a tag, such as ``(MIT OR GPL-2.0-only) AND
BSD-3-Clause``, is parsed by the shunting-yard method and evaluated to how
restrictive the terms are for someone who wants to use the text.
"""

from __future__ import annotations

import re
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import read_table

# Phrases that name a license outright.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further names, and sentences that only appear in the notice of one license.
NOTICES = NAMES | {
    "lesser general public license": "lgpl", "library general public license": "lgpl",
    "affero general public license": "agpl", "mozilla public license": "mpl",
    "eclipse public license": "epl", "boost software license": "bsl", "isc license": "isc",
    "bsd license": "bsd", "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "cc0": "cc0", "cc by": "cc-by", "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc", "cc by nc nd": "cc-by-nc",
    "creative commons attribution": "cc-by", "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
}
TAG = "spdx license identifier"

# How restrictive each license is, from 0 (do as you like) to 1 (no commercial use).
RESTRICTION = {
    "cc0": 0.0, "unlicense": 0.0, "mit": 0.2, "isc": 0.2, "bsd": 0.2, "bsl": 0.2, "zlib": 0.2,
    "apache": 0.25, "cc-by": 0.3, "mpl": 0.5, "epl": 0.5, "lgpl": 0.5, "cc-by-sa": 0.7,
    "gpl": 0.8, "agpl": 0.9, "cc-by-nc": 1.0,
}
UNKNOWN_RESTRICTION = 0.9
# An exception such as the one for linking takes this share off a license's restriction.
EXCEPTION_RELIEF = 0.4

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Bytes outside words become spaces and A-Z lower case; bytes of non-ASCII characters stay.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

SCAN_TYPE = ("n_words long, notices array<struct<phrase string, label string, first_word long>>, "
             "expressions array<struct<text string, labels array<string>, restriction double>>, "
             "restriction double")


def family(identifier: str) -> str:
    """The license family of an identifier: ``GPL-2.0-or-later`` is ``gpl``; others stand for themselves."""
    name = identifier.lower()
    known = [f for f in RESTRICTION if name == f or name.startswith((f + "-", f + "+"))]
    return max(known, key=len, default=name)


def complete_expression(text: str) -> tuple[list[str], int]:
    """The tokens of the longest complete expression at the start of a text, and where it ends."""
    tokens, at, depth, operand_next, complete, end = [], 0, 0, True, 0, 0
    while match := _TOKEN.match(text, at):
        token, at = match[1], match.end()
        if operand_next == (token in (")", *_PRECEDENCE)) or (token == ")" and not depth):
            break
        depth += (token == "(") - (token == ")")
        operand_next = token == "(" or token in _PRECEDENCE
        tokens.append(token)
        if not operand_next and not depth:
            complete, end = len(tokens), at
    return tokens[:complete], end


def to_postfix(tokens: list[str]) -> list[str]:
    """Shunting-yard: the operands and operators of a complete expression in the order of evaluation."""
    out, waiting = [], []
    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        elif token in _PRECEDENCE:
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= _PRECEDENCE[token]:
                out.append(waiting.pop())
            waiting.append(token)
        else:
            out.append(token)
    return out + waiting[::-1]


def evaluate(text: str) -> tuple[str, list[str], float] | None:
    """The expression at the start of a lower-case text, its license families and its restriction.

    A reader may choose between the sides of ``or`` and must obey both sides of
    ``and``; ``with`` names an exception, not a license. What follows the last
    complete expression is ignored, so a closing comment mark does no harm.
    Without any complete expression the result is None.
    """
    tokens, end = complete_expression(text)
    if not tokens:
        return None
    postfix, stack, labels = to_postfix(tokens), [], set()
    for i, token in enumerate(postfix):
        if token in _PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append({"or": min(left, right), "and": max(left, right),
                          "with": left * (1 - EXCEPTION_RELIEF)}[token])
        else:
            if postfix[i + 1:i + 2] != ["with"]:
                labels.add(family(token))
            stack.append(RESTRICTION.get(family(token), UNKNOWN_RESTRICTION))
    return text[:end].strip(), sorted(labels), stack[0]


@cache
def _automaton():
    import ahocorasick
    found = ahocorasick.Automaton()
    for phrase in (*NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str) -> dict:
    """All notices of a text with the place of their first word, and its evaluated expressions."""
    raw = text.encode("utf-8", "replace")
    words = raw.translate(_WORD_BYTES).split()
    joined = b" " + b" ".join(words) + b" "
    notices, tags, spaces, at = [], [], 0, 0
    for end, phrase in _automaton().iter(joined.decode("latin-1")):
        spaces += joined.count(b" ", at, end)
        at = end
        first = spaces - phrase.count(" ") - 1
        if phrase == TAG:
            tags.append(spaces - 1)
        else:
            notices.append((phrase, NOTICES[phrase], first))
    expressions = []
    if tags:
        wanted = set(tags)
        for number, word in enumerate(_WORD.finditer(raw)):
            if number in wanted and raw[word.end():word.end() + 1] == b":":
                stop = raw.find(b"\n", word.end())
                line = raw[word.end() + 1:stop if stop >= 0 else None]
                if result := evaluate(line.decode("utf-8", "replace").lower()):
                    expressions.append(result)
    # A name inside a longer one, as in that of the lesser license, says nothing of its own.
    limits, reach = [restriction for _, _, restriction in expressions], 0
    for first, end, label in sorted((first, -first - phrase.count(" ") - 1, label)
                                    for phrase, label, first in notices):
        if -end > reach:
            reach = -end
            limits.append(RESTRICTION[label])
    return {"n_words": len(words), "notices": notices, "expressions": expressions,
            "restriction": max(limits, default=0.0)}


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``documents`` with ``licenses`` added, a struct of what each whole text says about its license.

    ``n_words`` counts words of letters, digits and non-ASCII characters;
    ``notices`` lists every phrase with its label and first word;
    ``expressions`` the evaluated identifier tags; ``restriction`` is that of
    the strictest notice or expression, 0 without any. A null or empty text
    has no words and no notices. Repeated rows are scanned alike, and a
    column that is already named ``licenses`` is replaced.
    """
    @F.pandas_udf(SCAN_TYPE)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan_text(t or "") for t in texts],
                            columns=["n_words", "notices", "expressions", "restriction"])

    return documents.withColumn("licenses", scan(F.col("text")))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: places and labels of license names, all labels found, and the restriction."""
    found = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    named = F.filter("licenses.notices", lambda n: n["phrase"].isin(list(NAMES)))
    labels = F.concat(F.transform("licenses.notices", lambda n: n["label"]),
                      F.flatten(F.transform("licenses.expressions", lambda e: e["labels"])))

    def listed(values):
        return F.array_join(F.array_sort(F.array_distinct(values)), ",")

    return found.withColumn("_named", named).select(
        "doc_id", F.col("licenses.n_words").alias("n_words"), F.size("_named").cast("long").alias("n_base"),
        F.array_min("_named.first_word").alias("first_word"), F.array_max("_named.first_word").alias("last_word"),
        listed(F.col("_named.label")).alias("base_labels"), listed(labels).alias("labels"),
        F.col("licenses.restriction").alias("score"))
