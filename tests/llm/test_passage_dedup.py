import hashlib

from skyledger.llm import passage_dedup
from skyledger.llm.passage_dedup import remove_repeated_passages, run_passage_dedup
from tests.llm.rows import documents, prose
from tests.support import data_dir


def expected(texts):
    """Bytes, removed bytes, runs and the rest, from a set of all strings met so far."""
    met, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            if string in met:
                gone[at:at + 100] = b"\1" * 100
            met.add(string)
        rest = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), sum(g > p for p, g in zip(b"\0" + gone, gone)), hashlib.sha256(rest).hexdigest())
    return out


def test_given_documents(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()}
    rows = run_passage_dedup(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: tuple(r[1:]) for r in rows} == expected(texts)


def test_odd_documents(spark):
    a, b = prose(1), prose(2)
    texts = [None, "", "x" * 99, "x" * 350, "ab" * 200, a, a, b[:150] + a[50:300] + b[150:], a[20:119], a[20:120],
             "é" * 120, "zé" + "é" * 60, a + a]
    rows = remove_repeated_passages(documents(spark, texts).selectExpr("*", "1 AS at", "2 AS spans")).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.remaining).hexdigest()) for r in rows}
    assert got == expected(dict(enumerate(texts)))
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_phrases_of_a_common_trigger_are_not_compared_in_one_task(spark, monkeypatch):
    """A short passage with different surroundings in each text; the texts are made up."""
    monkeypatch.setattr(passage_dedup, "PHRASES_PER_TRIGGER", 20)
    passage = prose(0)[:130]
    texts = [prose(2 * i + 1)[:200] + passage + prose(2 * i + 2)[:200] for i in range(60)]
    texts += [prose(2 * i + 1)[150:200] + passage + prose(i + 500)[:90] for i in range(20)]

    wanted = expected(dict(enumerate(texts)))
    found = passage_dedup._spans_of_common_triggers
    calls = []
    monkeypatch.setattr(passage_dedup, "_spans_of_common_triggers", lambda b: calls.append(b.count()) or found(b))
    rows = remove_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.remaining).hexdigest()) for r in rows} == wanted
    assert calls[0] > 20


def test_only_strings_that_may_be_shared_are_compared(spark, monkeypatch):
    """A common passage between words of each text's own; the texts are made up."""
    monkeypatch.setattr(passage_dedup, "PHRASES_PER_TRIGGER", 20)
    passage = prose(0)[:130]
    texts = [prose(2 * i + 1)[:200] + passage + prose(2 * i + 2)[:200] for i in range(200)]
    find, sizes = passage_dedup._strings_to_compare, []

    def counted(bodies):
        found = find(bodies.coalesce(1)).localCheckpoint()
        sizes.append((bodies.selectExpr(f"sum(length(body) - {passage_dedup.LENGTH - 1})").first()[0],
                      found.selectExpr("sum(high - low + 1)").first()[0]))
        return found

    monkeypatch.setattr(passage_dedup, "_strings_to_compare", counted)
    rows = remove_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.remaining).hexdigest())
            for r in rows} == expected(dict(enumerate(texts)))
    assert sizes[0][1] < sizes[0][0] / 2
