import hashlib
from collections import defaultdict

import numpy as np

from skyledger.llm import line_dedup
from skyledger.llm.line_dedup import drop_repeated_lines, run_line_dedup
from skyledger.llm.perfect_hash import PerfectHash
from tests.llm.rows import documents
from tests.support import data_dir


def expected(texts):
    """What each document keeps, by a dictionary of whole line keys."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = PerfectHash.from_bytes(*PerfectHash.build(keys[:, 0], keys[:, 1]).to_bytes())
    assert sorted(table.lookup(keys[:, 0], keys[:, 1])) == list(range(5000))
    assert len(PerfectHash.build(keys[:0, 0], keys[:0, 1]).lookup(keys[:, 0], keys[:, 1])) == 5000


def test_given_documents(spark):
    source = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect()
    want = expected({r.doc_id: r.text for r in source})
    got = {r.doc_id: r for r in run_line_dedup(spark, data_dir("sf0.01")).collect()}
    assert len(got) == len(want)
    for i, (n, dropped, text) in want.items():
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept_sha256) == (
            n, dropped, hashlib.sha256(text.encode()).hexdigest())


def test_odd_documents_with_and_without_frequent_keys(spark, monkeypatch):
    texts = [None, "", "one shared line\nb", " One SHARED line\r\nown text here", "ÉCOLE shared x\n\n", "école shared x",
             "short\nshort", "twice the same\ntwice the same", "twice the same", "\n" * 5000 + "one shared line"]
    want = expected(dict(enumerate(texts)))
    for frequent in (0, 4096):
        monkeypatch.setattr(line_dedup, "FREQUENT_KEYS", frequent)
        table = documents(spark, texts).selectExpr("*", "'x' AS key", "0 AS shard", "7 AS n_lines")
        got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in drop_repeated_lines(table).collect()}
        assert got == want
    assert drop_repeated_lines(documents(spark, [])).count() == 0
