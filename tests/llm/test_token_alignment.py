"""Alignment of two tokenizers. All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import pytest

from skyledger.llm import token_alignment
from skyledger.llm.token_alignment import (Tokenizers, WordAligner, align_tokenizers, pack_arrays,
                                           run_token_alignment, unpack_arrays)
from tests.llm.rows import documents, prose
from tests.support import data_dir


@pytest.fixture(scope="module")
def tokenizers():
    home = os.environ["TOKENIZER_DIR"]
    return Tokenizers.load(os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model"))


def spans(ids, table):
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(table[i])))
        at += len(table[i])
    return out


def brute_force(texts, tokenizers):
    """Compare every token of one side with every token of the other."""
    rows = []
    for text in texts:
        (a,), (b,) = tokenizers.encode([text or ""])
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t[i] for i in ids) != whole
                           for ids, t in ((a, tokenizers.a_bytes), (b, tokenizers.b_bytes))):
            a, b = [], []
        a, b = spans(a, tokenizers.a_bytes), spans(b, tokenizers.b_bytes)
        links = Counter((x, y) for x, s, e in a for y, s2, e2 in b if s < e2 and s2 < e)
        cuts = [0] + sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
                  for low, high in zip(cuts, cuts[1:])]
        rows.append((len(a), len(b), links, groups))
    holders = Counter(pair for row in rows for pair in row[2])
    best = {}
    for (a, _), n in holders.items():
        best[a] = max(best.get(a, 0), n)
    return [(n_a, n_b, len(groups), links.total(),
             sum(n for pair, n in links.items() if holders[pair] == best[pair[0]]),
             sum(n * holders[pair] for pair, n in links.items()),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for n_a, n_b, links, groups in rows], holders


TEXTS = [None, "", " ", "  two  spaces\n\tand tabs ", "▁ is a marker", "<|endoftext|> <s> <0x41>", "日本語 \U0001f600 é\x00",
         "unbelievable internationalisation", "unbelievable internationalisation", "x" * 700, "1234567890 12.5%"]


def test_matches_every_pair_of_tokens_compared(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "TEXTS_AT_ONCE", 7)
    texts = TEXTS + [prose(i, 40) for i in range(60)]
    table = documents(spark, texts).selectExpr("*", "1 AS part", "2 AS run").repartition(3)
    expected, holders = brute_force(texts, tokenizers)
    aligned, pairs = align_tokenizers(table, tokenizers, parts=5)
    assert {r[0]: tuple(r[1:]) for r in aligned.collect()} == dict(enumerate(expected))
    assert {(r.a_id, r.b_id): r.documents for r in pairs.collect()} == holders


def test_words_are_encoded_once_and_white_space_stays_whole(tokenizers, monkeypatch):
    texts = ["a b\x1c c  d  e   f \n g\n\n h", "a ▁b c", " a b", "a b ", "don't 's it'S 12 3", "x \u3000 y\xa0 z", "é \u0301 x"]
    wanted, _ = brute_force(texts, tokenizers)
    encode, seen = Tokenizers.encode, []
    monkeypatch.setattr(Tokenizers, "encode", lambda self, t: seen.extend(t) or encode(self, t))
    aligner = WordAligner(tokenizers)
    counts, digests, _ = aligner.align(texts)
    assert [(*c, d) for c, d in zip(counts.tolist(), digests)] == [(*w[:4], w[6]) for w in wanted]
    seen.clear()
    repeated = [prose(1)] * 20
    assert len({*aligner.align(repeated)[1], *aligner.align(repeated)[1]}) == 1
    assert sum(map(len, seen)) <= len(prose(1))


def test_many_runs(spark, tokenizers, monkeypatch):
    """Small runs, merged in several groups, give the same sums."""
    monkeypatch.setattr(token_alignment, "RUNS_AT_ONCE", 2)
    texts = [prose(i, 30) for i in range(40)]
    aligned, _ = align_tokenizers(documents(spark, texts).repartition(8), tokenizers)
    assert {r[0]: tuple(r[1:]) for r in aligned.collect()} == dict(enumerate(brute_force(texts, tokenizers)[0]))


def test_no_documents_or_no_tokens(spark, tokenizers):
    assert align_tokenizers(documents(spark, []), tokenizers)[0].count() == 0
    rows = align_tokenizers(documents(spark, [None, ""]), tokenizers)[0].collect()
    assert sorted(map(tuple, rows)) == [(0, 0, 0, 0, 0, 0, 0, ""), (1, 0, 0, 0, 0, 0, 0, "")]


def test_arrays_come_back():
    import numpy as np
    arrays = [np.arange(5), np.zeros(0, np.uint32), np.array([1.5])]
    assert [x.tolist() for x in unpack_arrays(pack_arrays(*arrays))] == [x.tolist() for x in arrays]


def test_query(spark):
    result = run_token_alignment(spark, data_dir("sf0.001"))
    assert result.count() == spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").count()
    assert result.where("n_groups > least(n_a, n_b) OR n_best > n_links OR n_links > n_a + n_b").count() == 0
