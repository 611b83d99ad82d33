import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm import packing
from skyledger.llm.packing import Corpus, NeighbourIndex, TermCounts, WordTokenizer, pack, packed_pieces, run_packing
from tests.llm.rows import documents, prose
from tests.support import data_dir


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def assert_packed(rows, ids_of, shards=1):
    """Every id lies in one piece, offsets have no gaps and only the ends of shards are short."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == ids_of.keys()
    for doc, own in pieces.items():
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            part = np.array(ids_of[doc][at:at + r.length], "<u4").tobytes()
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part), len(ids_of[doc]))
            at += r.length
        assert at == len(ids_of[doc])
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= 2048 and at & (at - 1) == 0


def test_given_documents(spark, path):
    plain = Tokenizer.from_file(path)
    source = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()
    ids = {r.doc_id: plain.encode(r.text or "", add_special_tokens=False).ids + [1] for r in source}
    assert_packed(run_packing(spark, data_dir("sf0.001")).collect(), ids)


def test_word_by_word_ids_are_the_same(path):
    plain = Tokenizer.from_file(path)
    texts = ["It's HIS dog's.  a.b!. c,. (d.) É.x é. ΑΣ. don't, 12. x y\tz\r\n<|endoftext|>. ", "", "\n ."]
    for text, got in zip(texts, WordTokenizer(path).encode(texts)):
        assert got.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_words_with_marks_are_not_encoded_again(path, monkeypatch):
    """The word, letter and mark order is made up for the test."""
    tokenizer, encoded = WordTokenizer(path), []
    ids = WordTokenizer._ids
    monkeypatch.setattr(WordTokenizer, "_ids", staticmethod(lambda t, text: encoded.append(text) or ids(t, text)))
    texts = ["river river, river. RIVER", "river İ. İ, i̇.", "river. delta,"]
    plain = Tokenizer.from_file(path)
    for text in texts:
        assert tokenizer.encode([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids
    assert " ".join(encoded).split().count("river") == 1 and "~ river" not in " ".join(encoded)


def terms(*documents):
    return TermCounts.of([np.array(d) for d in documents])


def test_neighbours_share_rare_terms():
    found = terms([5, 6, 7, 1], [8, 9, 10, 1], [5, 6, 11, 1], [12, 13, 1])
    assert NeighbourIndex(found).scores(np.array([0]))[0, 1:].argmax() == 1
    pieces = pack(found, window=8)
    assert sum(p[2] for p in pieces) == 15
    assert [p[0] for p in pieces][:2] == [0, 2]


def test_scores_are_those_of_the_formula():
    rng = np.random.default_rng(3)
    # Some terms are in most documents and some in very few, as both are added up differently.
    documents = [np.minimum(rng.geometric(0.02, rng.integers(1, 90)), 999) for _ in range(230)]
    found = TermCounts.of(documents)
    holders = np.bincount(found.terms, minlength=1000)
    corpus = Corpus.of(500, 40_000, holders)
    got = NeighbourIndex(found, corpus).scores(np.arange(0, 230, 7))
    for row, seed in zip(got, documents[::7]):
        for score, document in zip(row, documents):
            want = 0.0
            for term in set(seed.tolist()) & set(document.tolist()):
                count = (document == term).sum()
                rarity = np.log(1 + (500 - holders[term] + 0.5) / (holders[term] + 0.5))
                want += rarity * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(document) / 80))
            assert score == pytest.approx(want, rel=1e-4, abs=1e-4)


def test_odd_documents(spark, path):
    plain = Tokenizer.from_file(path)
    texts = [None, "", "a", prose(1, 9000), prose(2), prose(2)] + ["same text here"] * 50
    rows = packed_pieces(documents(spark, texts).selectExpr("*", "1 AS shard", "'x' AS ids")).collect()
    assert_packed(rows, {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)})
    assert packed_pieces(documents(spark, [])).count() == 0


def test_neighbours_come_from_the_whole_corpus(spark, path, monkeypatch):
    """Related pairs stand far apart among many unrelated texts and many shards, and still share a window."""
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 300)
    n = 2400
    texts = [prose(i % (n // 2), 250) for i in range(n)]
    rows = packed_pieces(documents(spark, texts), path).collect()
    plain = Tokenizer.from_file(path)
    assert_packed(rows, {i: plain.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)})
    windows = defaultdict(set)
    for r in rows:
        windows[r.doc_id].add(r.sequence_id)
    together = sum(bool(windows[i] & windows[i + n // 2]) for i in range(n // 2))
    assert together > 0.8 * n // 2


def test_all_terms_of_a_seed_count():
    """One shared rare term weighs less than many shared common ones."""
    common = list(range(100, 160))
    found = terms(common + list(range(200, 220)), common, [200, 201, 202], *[[7]] * 3)
    assert NeighbourIndex(found).scores(np.array([0]))[0, 1:].argmax() == 0
