"""License scans. All texts are made up for the tests."""

import random
import re

import pytest

from skyledger.llm.license_scan import (NAMES, RESTRICTION, complete_expression, evaluate, run_license_scan,
                                        scan_licenses, scan_text, to_postfix)
from tests.llm.rows import documents
from tests.support import data_dir


def named_places(text):
    """Every license name by comparing the words at each place."""
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return len(words), sorted((i, NAMES[p]) for p in NAMES for i in range(len(words))
                              if words[i:i + len(p.split())] == p.split())


def test_names_match_a_word_by_word_search():
    pick = random.Random(5)
    parts = ["MIT", "license", "License", "apache", "General", "Public", "lesser", "é", "ſ", "K", "-", ",", "\n", " ", "_"]
    for _ in range(500):
        text = "".join(pick.choice(parts) + pick.choice([" ", "", "\x7f"]) for _ in range(40))
        found = scan_text(text)
        assert (found["n_words"], sorted((first, label) for phrase, label, first in found["notices"]
                                         if phrase in NAMES)) == named_places(text)


def test_expressions():
    assert to_postfix(complete_expression("a or b and c with d")[0]) == ["a", "b", "c", "d", "with", "and", "or"]
    assert evaluate(" (mit or gpl-2.0-only) and bsd-3-clause */") == (
        "(mit or gpl-2.0-only) and bsd-3-clause", ["bsd", "gpl", "mit"], RESTRICTION["bsd"])
    assert evaluate("gpl-2.0 with classpath-exception-2.0")[1:] == (["gpl"], pytest.approx(0.48))
    assert evaluate("mit or") == ("mit", ["mit"], RESTRICTION["mit"])
    assert evaluate("mit) and gpl")[0] == "mit"
    assert evaluate("lgpl-2.1+")[1] == ["lgpl"] and evaluate("own-terms")[1] == ["own-terms"]
    assert evaluate("") is evaluate("or mit") is evaluate("(mit") is None
    assert len(complete_expression("(" * 5000 + "mit" + ")" * 5000)[0]) == 10_001


def test_restriction_of_a_text():
    assert scan_text("under the GNU Lesser General Public License")["restriction"] == RESTRICTION["lgpl"]
    assert scan_text("# SPDX-License-Identifier: MIT\nunder the Apache License")["restriction"] == RESTRICTION["apache"]
    assert scan_text("the SPDX license identifier GPL-2.0")["expressions"] == []


def test_job(spark):
    long_text = "mit license " * 50_000
    table = documents(spark, [None, "", "no terms", long_text, long_text]).selectExpr("*", "1 AS licenses")
    rows = {r.doc_id: r.licenses for r in scan_licenses(table).collect()}
    assert [rows[i].n_words for i in range(5)] == [0, 0, 2, 100_000, 100_000]
    assert len(rows[3].notices) == 50_000 and rows[3] == rows[4] and rows[0].notices == []
    assert scan_licenses(documents(spark, [])).count() == 0


def test_query_over_all_documents(spark):
    result = {r.doc_id: r for r in run_license_scan(spark, data_dir("sf0.001")).collect()}
    for doc in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect():
        row, (n_words, places) = result.pop(doc.doc_id), named_places(doc.text or "")
        assert (row.n_words, row.n_base) == (n_words, len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1
    assert not result
