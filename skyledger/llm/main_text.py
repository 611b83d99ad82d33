"""Main text of web pages: a linear-chain conditional random field over text blocks.

Each block is labelled article or surroundings. Its features are the tags and
class names that enclose it and the shape of its text; the chain adds how
likely neighbouring blocks share a label. The field is trained on labelled
pages that ``labelled_page`` composes from common page layouts, and a page's
labels are decoded together by the Viterbi algorithm.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.page_blocks import Block, page_blocks
from skyledger.sources.tables import read_table

TRAINING_PAGES = 600
STEPS = 150

# Layouts of the training pages: what encloses articles, and what encloses everything else.
_ARTICLE = ["<article>", "<main>", "<div class='content'>", "<div id='main-content'>", "<div class='post entry'>",
            "<div class='article-body'>", "<section class='story text'>", "<div role='main'>", "<div>", "<body>"]
_AROUND = {
    "nav": ["<nav>", "<div class='menu'>", "<ul class='navbar navigation'>", "<div class='breadcrumbs'>", "<div id='toc'>"],
    "header": ["<header>", "<div class='header'>", "<div id='masthead' role='banner'>", "<div class='topbar'>"],
    "footer": ["<footer>", "<div class='footer'>", "<div class='copyright'>", "<div role='contentinfo'>"],
    "side": ["<aside>", "<div class='sidebar'>", "<div class='widget related'>", "<div class='recommended'>",
             "<div class='share social'>", "<div role='complementary'>"],
    "notice": ["<div class='notice'>", "<div class='cookie consent'>", "<div class='alert'>", "<div id='gdpr'>",
               "<div class='popup modal'>", "<p class='notice'>", "<div class='cookies'>", "<dialog>",
               "<div class='disclaimer warning'>"],
    "ad": ["<div class='ad'>", "<div class='ads'>", "<div class='advert'>", "<ins class='adsbygoogle'>",
           "<div class='sponsored promo'>", "<div class='advertisement banner'>"],
    "form": ["<form>", "<form class='newsletter subscribe'>", "<div class='login signup'><form>", "<div class='search'>"],
    "comments": ["<section class='comments'>", "<div id='comments'>", "<div class='comment reply'>",
                 "<ol class='commentlist'>", "<div id='disqus thread'>", "<div class='reviews responses'>"],
}


def _closing(opening: str) -> str:
    return "".join(f"</{part.split()[0].strip('>')}>" for part in reversed(opening[1:].split("<")))


def labelled_page(pick: random.Random) -> str:
    """A made-up page; article text starts with ``+``, all other text with ``-``."""
    def words(low: int, high: int, sign: str) -> str:
        chosen = ["".join(pick.choice(["an", "ro", "ti", "se", "lu", "o"]) for _ in range(pick.randint(1, 4)))
                  for _ in range(pick.randint(low, high))]
        return sign + " ".join(chosen) + pick.choice([".", ".", ""])

    def around(kind: str) -> str:
        opening, parts = pick.choice(_AROUND[kind]), []
        for _ in range(pick.randint(1, 5)):
            if kind == "nav" or pick.random() < 0.2:
                parts.append(f"<li><a href='/x'>{words(1, 4, '-')}</a></li>")
            elif kind == "form":
                parts.append(f"<label>{words(1, 4, '-')}</label><input><button>{words(1, 2, '-')}</button>")
            else:
                text = words(2, 60 if kind in ("comments", "side") else 25, "-")
                parts.append(pick.choice(["<p>{}</p>", "<div>{}</div>", "{}", "<h3>{}</h3>", "<li>{}</li>"]).format(text))
        return opening + "".join(parts) + _closing(opening)

    opening, body = pick.choice(_ARTICLE), [f"<h1>{words(2, 12, '+')}</h1>"]
    for _ in range(pick.randint(1, 14)):
        body.append(pick.choice(["<p>{}</p>"] * 6 + ["<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>",
                                 "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>", "<div>{}</div>"])
                    .format(words(1, 80, "+")))
        if pick.random() < 0.25:
            body.append(around(pick.choice(["ad", "notice", "side", "form"])))
    if pick.random() < 0.3:
        body.append(around("comments"))
    kinds = list(_AROUND)
    top = "".join(around(k) for k in pick.sample(["nav", "header", "notice", "ad", "form"], pick.randint(0, 4)))
    bottom = "".join(around(k) for k in pick.sample(kinds, pick.randint(0, 5)))
    return f"<body>{top}{opening}{''.join(body)}{_closing(opening) if opening != '<body>' else ''}{bottom}</body>"


def block_features(block: Block) -> list[str]:
    """The names of the features that hold for a block."""
    size = min(5, len(block.text).bit_length() // 2)
    return [*block.names, f"own {block.tag}", f"size {size}", f"linked {round(2 * block.link_share)}",
            "sentence" if block.text[-1] in ".!?…。\"”" else "no stop"]


class BlockField:
    """A two-label conditional random field: feature weights and label-to-label weights."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights, self.steps = weights, steps

    @classmethod
    def fit(cls, pages: int = TRAINING_PAGES, seed: int = 5) -> "BlockField":
        """Maximise the penalised likelihood of made-up labelled pages by gradient steps."""
        pick = random.Random(seed)
        found = [page_blocks(labelled_page(pick)) for _ in range(pages)]
        labels = [[int(b.text[0] == "+") for b in p] for p in found]
        rows = [[block_features(Block(b.text[1:] or "-", b.link_share, b.tag, b.names)) for b in p] for p in found]
        names = {n: i for i, n in enumerate(sorted({n for p in rows for f in p for n in f}))}
        longest = max(map(len, rows))
        x = np.zeros((pages, longest, len(names)), np.float32)
        y, real = np.zeros((pages, longest), int), np.zeros((pages, longest), bool)
        for i, page in enumerate(rows):
            for t, present in enumerate(page):
                x[i, t, [names[n] for n in present]] = 1
            y[i, :len(page)], real[i, :len(page)] = labels[i], True
        x, w, steps = x.reshape(-1, len(names)), np.zeros(len(names)), np.zeros((2, 2))
        square_w, square_steps = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
        pair = real[:, 1:]
        seen = np.array([[np.sum(pair & (y[:, :-1] == a) & (y[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)])
        for _ in range(STEPS):
            node = np.zeros((pages, longest, 2))
            node[:, :, 1] = (x @ w.astype(np.float32)).reshape(pages, longest)
            forward, backward = node.copy(), np.zeros_like(node)
            for t in range(1, longest):
                forward[:, t] += np.logaddexp(*(forward[:, t - 1, a, None] + steps[a] for a in (0, 1)))
            for t in range(longest - 2, -1, -1):
                after = np.logaddexp(*(steps[:, b] + (node[:, t + 1, b] + backward[:, t + 1, b])[:, None] for b in (0, 1)))
                backward[:, t] = np.where(real[:, t + 1, None], after, 0)
            both = forward + backward
            chance = 1 / (1 + np.exp(both[:, :, 0] - both[:, :, 1]))
            joint = (forward[:, :-1, :, None] + steps + (node + backward)[:, 1:, None, :])
            joint = np.exp(joint - joint.max((2, 3), keepdims=True))
            joint = (joint / joint.sum((2, 3), keepdims=True) * pair[:, :, None, None]).sum((0, 1))
            slope = np.where(real, y - chance, 0).reshape(-1) @ x - 0.05 * w
            square_w += slope ** 2
            w += 0.5 * slope / np.sqrt(square_w)
            square_steps += (seen - joint) ** 2
            steps = steps + 0.5 * (seen - joint) / np.sqrt(square_steps)
        return cls({n: float(w[i]) for n, i in names.items()}, steps)

    def decode(self, blocks: list[Block]) -> list[bool]:
        """Viterbi: True for the blocks of the article. Equal paths go to surroundings."""
        (oo, oi), (io, ii) = self.steps.tolist()
        outside = inside = 0.0
        back = []
        for block in blocks:
            score = sum(self.weights.get(n, 0.0) for n in block_features(block))
            back.append((inside + io > outside + oo, inside + ii > outside + oi) if back else (False, True))
            if len(back) > 1:
                outside, inside = max(outside + oo, inside + io), max(outside + oi, inside + ii) + score
            else:
                inside = score
        label, out = inside > outside, []
        for previous in reversed(back):
            out.append(label)
            label = previous[label]
        return out[::-1]


def extract_main_text(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``: the article of each whole ``html``.

    Blocks come in page order, joined by one space. A null or empty page, or one
    without an article, gives an empty text. Columns of the added names are
    replaced, others pass through; each row is handled alone.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field or BlockField.fit())

    @F.pandas_udf("string")
    def article(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = map(page_blocks, (p or "" for p in batch))
            yield pd.Series([" ".join(b.text for b, kept in zip(p, shared.value.decode(p)) if kept) for p in found],
                            dtype=object)

    return pages.withColumn("text", article("html")).withColumn("n_chars", F.length("text").cast("long"))


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
