"""Personal data in texts: strict formats, plus candidates that boosted trees accept.

Strict patterns find e-mail addresses, IPv4 addresses, payment cards and
international phone numbers. Looser generators then propose further, possibly
overlapping spans (cards glued to other numbers, national phone numbers,
spelled-out e-mail addresses). Boosted trees score each proposal from its
format and the words around it. A threshold per kind, calibrated on held-out
examples for precision, selects the spans that are added.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.boosting import BoostedTrees
from skyledger.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TRAINING_EXAMPLES = 3000
PRECISION = 0.99

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
# Possessive digits after a non-digit: the same leftmost matches, without retries inside a run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE = {
    "card": re.compile(r"(?<![0-9A-Za-z])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{3,4}(?![0-9A-Za-z])"
                       r"|(?<![0-9A-Za-z])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9A-Za-z])"),
    "phone": re.compile(r"(?<![0-9A-Za-z+.])(?:00[0-9]{1,3}[ .-])?\(?[0-9]{2,5}\)?[ ./-]{1,2}"
                        r"[0-9]{3,4}[ .-]?[0-9]{2,5}(?![0-9A-Za-z])"),
}
_SPELLED_AT = re.compile(r" ?[\[({]at[\])}] ?")
_SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?[\[({]dot[\])}] ?)[A-Za-z0-9-]+)+")
_CUES = [re.compile(p, re.I) for p in (
    r"phone|\btel|call|fax|mobile|whatsapp|ring|text me", r"card|visa|amex|credit|debit|\bpay",
    r"mail|contact|write|reach", r"order|invoice|version|isbn|\bref|item|\bno\b|serial|page|score|token")]


def luhn(digits: str) -> bool:
    """True if a digit string passes the Luhn checksum."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _left_run(text: str, end: int, floor: int) -> int:
    start = end
    while start > floor and text[start - 1] in _LOCAL:
        start -= 1
    return start


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Every strict match as (kind, start, end), by kind and then by start."""
    found = []
    floor, at = 0, text.find("@")
    while at >= 0:
        start, domain = _left_run(text, at, floor), _DOMAIN.match(text, at + 1)
        floor = at + 1
        if start < at and domain:
            found.append(("email", start, domain.end()))
            floor = domain.end()
        at = text.find("@", floor)
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def proposals(text: str) -> list[tuple[str, int, int]]:
    """High-recall candidate spans; they may overlap each other and strict spans."""
    found = []
    for m in _SPELLED_AT.finditer(text):
        start, domain = _left_run(text, m.start(), 0), _SPELLED_DOMAIN.match(text, m.end())
        if start < m.start() and domain:
            found.append(("email", start, domain.end()))
    if _DIGIT.search(text):
        for kind, pattern in _LOOSE.items():
            found += [(kind, *m.span()) for m in pattern.finditer(text)]
    return found


def features(text: str, span: tuple[str, int, int]) -> list[float]:
    """Format and context of one candidate as numbers."""
    kind, start, end = span
    body, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 12]
    digits = _digits(body)
    groups = re.findall("[0-9]+", body)
    return [KINDS.index(kind), len(digits), len(groups), len(body) - len(digits),
            luhn(digits) if digits else -1, body.count("("), body.count("-"), body.count("/"),
            max(map(len, groups), default=0), min(map(len, groups), default=0),
            body.startswith(("0", "(")), bool(re.match(r"(19|20)\d\d\b", body)),
            before.endswith(("$", "€", "£", "#", "=", '"', "=\"")), after[:1] in ("%", "€", "$"),
            *(bool(cue.search(before)) for cue in _CUES)]


def _example(pick: random.Random) -> tuple[str, str, bool]:
    """A made-up passage, its target span and whether the target is personal data."""
    number = lambda n: "".join(pick.choice("0123456789") for _ in range(n))
    word = lambda: "".join(pick.choice(["an", "te", "lo", "ri", "mu", "sh"]) for _ in range(pick.randint(1, 4)))
    form = pick.randrange(8)
    if form in (0, 1):
        stem = pick.choice(["4" + number(14), "5" + number(14), "37" + number(12)])
        check = next(c for c in "0123456789" if luhn(stem + c))
        real = form == 0
        card = stem + (check if real else str((int(check) + pick.randint(1, 9)) % 10))
        if len(card) == 16 and pick.random() < 0.4:
            card = pick.choice("- ").join(card[i:i + 4] for i in range(0, 16, 4))
        cue = pick.choice(["card ", "visa ", "paid with ", word() + " ", number(2) + " "])
        return cue, card, real
    if form in (2, 3):
        target = pick.choice([f"({number(3)}) {number(3)}-{number(4)}", f"0{number(2)} {number(4)} {number(3)}",
                              f"{number(3)}-{number(3)}-{number(4)}", f"0{number(3)}/{number(6)}"])
        return pick.choice(["phone: ", "call ", "tel. ", "mobile ", "fax "]), target, True
    if form in (4, 5):
        target = pick.choice([f"20{number(2)}-{number(3)}-{number(4)}", f"{number(3)} {number(3)}",
                              f"{number(2)} {number(3)} {number(3)}", f"{number(3)}-{number(4)}",
                              f"{number(4)} {number(4)}", f"{number(3)}-{number(3)}-{number(4)}"])
        return pick.choice(["order ", "invoice ", "version ", "ref ", "page ", "score ", word() + " "]), target, False
    if form == 6:
        dot, at = pick.choice(["[dot]", " [dot] ", "(dot)", "."]), pick.choice([" [at] ", "(at)", "[at]", " (at) "])
        return pick.choice(["mail ", "contact ", word() + " "]), f"{word()}.{word()}{at}{word()}{dot}org", True
    return word() + " ", f"{word()} (at) {word()}.{word().capitalize()}", False


@lru_cache(maxsize=4)
def fitted(examples: int = TRAINING_EXAMPLES, precision: float = PRECISION,
           seed: int = 11) -> tuple[BoostedTrees, dict[str, float]]:
    """The classifier and the score each kind needs.

    Fitted on ``examples`` made-up passages. A third of them is held out: a
    kind's threshold is the lowest score from which ``precision`` of the held-out
    candidates are right.
    """
    pick = random.Random(seed)
    x, y = [], []
    for _ in range(examples):
        cue, target, real = _example(pick)
        text = f"{cue}{target} {pick.choice(['and then', 'or', 'is the', 'for'])}"
        for span in proposals(text):
            x.append(features(text, span))
            y.append(real and text[span[1]:span[2]] == target)
    x, y = np.array(x, float), np.array(y, float)
    held = np.arange(len(y)) % 3 == 0
    model = BoostedTrees().fit(x[~held], y[~held])
    scores, thresholds = model.probability(x[held]), {}
    for i, kind in enumerate(KINDS):
        own = x[held][:, 0] == i
        order = np.argsort(-scores[own], kind="stable")
        right = np.cumsum(y[held][own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, float(scores[own][order][good[-1]])) if len(good) else 1.1
    return model, thresholds


def all_spans(text: str, strict: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Strict spans plus the accepted proposals that overlap none of them, best score first."""
    candidates = [c for c in proposals(text) if all(c[2] <= s or e <= c[1] for _, s, e in strict)]
    taken = list(strict)
    if candidates:
        model, thresholds = fitted()
        scores = model.probability(np.array([features(text, c) for c in candidates], float))
        for score, (kind, start, end) in sorted(zip(scores, candidates), key=lambda x: (-x[0], x[1][1:])):
            if score >= thresholds[kind] and all(end <= s or e <= start for _, s, e in taken):
                taken.append((kind, start, end))
    return sorted(taken, key=lambda s: (KINDS.index(s[0]), s[1]))


def joined(spans: list[tuple[str, int, int]]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans merge."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every whole text: strict counts and digest, all spans, the redacted text.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` (strict
    matches), ``base_sha256`` (digest of the strict spans), ``spans`` (all
    spans; code points, end exclusive) and ``redacted`` (null for a null text).
    A null text counts as empty. Each row is handled alone, so repeated rows
    give repeated results and extra columns do not matter.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                body = text or ""
                strict = strict_spans(body)
                spans = all_spans(body, strict)
                counts = [sum(s[0] == kind for s in strict) for kind in KINDS]
                rows.append((doc_id, *counts, hashlib.sha256(joined(strict).encode()).hexdigest(),
                             joined(spans), None if text is None else redact(body, spans)))
            yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256",
                                              "spans", "redacted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
              "base_sha256 string, spans string, redacted string")


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data replaced in ``text`` and ``n_chars`` set to match.

    All other columns pass through. Rows are handled one by one, without a join.
    """
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else redact(t, all_spans(t, strict_spans(t))))

    return (documents.withColumn("text", clean("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the personal data in each document."""
    return find_personal_data(read_table(spark, folder, "documents")).drop("redacted")
