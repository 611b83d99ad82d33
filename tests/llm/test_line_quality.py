import re
from collections import Counter

from skyledger.llm.line_quality import SYMBOLS, line_quality, run_line_quality
from tests.llm.rows import documents, prose
from tests.support import data_dir

BLANK = " \t\n\x0b\x0c\r"


def counted(text):
    """The five counts of one text, worked out word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if x.strip(BLANK)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in SYMBOLS),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_match_a_word_by_word_count(spark):
    rows = {r.doc_id: r for r in run_line_quality(spark, data_dir("sf0.001")).collect()}
    source = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()
    assert len(rows) == len(source)
    for d in source:
        r = rows[d.doc_id]
        expected = counted(d.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_odd_texts(spark):
    texts = [None, "", " \x0b\r\n ", "a b a b a b a", "é\x85x y z", "x\n\nx\n x\nx", "\x0c".join("ab" * 40)]
    rows = {r.doc_id: r for r in line_quality(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(t)
        assert r.base_failed and not r.kept


def test_prose_stays_and_noise_goes(spark):
    good = "\n".join(prose(i) for i in range(3))
    menu = " | ".join(prose(9, 200).split())
    decorated = " ".join(w + "***" for w in prose(7, 200).split())
    shouted = "!! ".join(prose(8, 200).upper().split())
    mixed = good + "\n" + " | ".join(prose(5, 20).split())
    rows = {r.doc_id: r for r in line_quality(documents(
        spark, [good, menu, decorated, shouted, mixed])).collect()}
    assert [rows[i].kept for i in range(5)] == [True, False, False, False, True]
    assert rows[0].clean_text == good and rows[4].clean_text == good


def test_empty_table_and_clashing_columns(spark):
    assert line_quality(documents(spark, [])).count() == 0
    clash = documents(spark, [prose(1)]).selectExpr("*", "'x' AS n_words", "1 AS kept")
    assert line_quality(clash).first().n_words == 120
