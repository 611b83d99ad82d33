import numpy as np

from skyledger.llm.language_id import (LanguageFilters, fit_filters, grams, identify_languages,
                                       run_language_id)
from tests.llm.rows import documents
from tests.support import data_dir


def test_held_out_accuracy(spark):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect()}
    rows = run_language_id(spark, data_dir("sf0.01")).where("held_out AND lang_pred <> 'und'").collect()
    assert len(rows) > 150
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_filters_hold_every_gram_of_their_language():
    sets = {f"l{i}": grams(f"text of language {i} " * 3) for i in range(20)}
    filters = LanguageFilters.of(sets)
    assert filters.table.dtype == np.uint32
    assert filters.predict("text of language 7")[0] == "l7"


def test_odd_texts(spark):
    filters = fit_filters(documents(spark, ["the cat and the dog", None]))
    texts = [None, "", "12 34 _!", "½ ² ①", "é", "cat", "the " * 100_000]
    rows = identify_languages(documents(spark, texts).selectExpr("*", "'x' AS score"), filters).collect()
    assert [r.lang_pred for r in sorted(rows)] == ["und", "und", "und", "und", "en", "en", "en"]
    assert fit_filters(documents(spark, [])).predict("abc") == ("und", 0.0)
    assert identify_languages(documents(spark, []), filters).count() == 0


def test_copies_of_a_text_count_once_in_the_sample(spark):
    """Without that, the copies alone would use up the sample's size."""
    copies = spark.range(100).selectExpr("repeat('the cat and the dog ', 10000) AS text", "'en' AS lang")
    other = spark.range(1).selectExpr("'zyxqwv' AS text", "'en' AS lang")
    assert fit_filters(copies.union(other).coalesce(1)).predict("zyxqwv") == ("en", 1.0)
