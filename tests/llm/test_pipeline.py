import corpus_pipeline
from tests.llm.rows import documents, prose


def test_stages_on_made_up_documents(spark):
    shared = "This line is in several documents."
    good = [f"{shared}\n{prose(i, 150)}" for i in range(4)]
    copy = prose(0, 150).replace(prose(0, 150).split()[70], "changed", 1)
    mail = prose(9, 150) + "\nWrite to jan@site.org soon."  # made-up address
    docs = documents(spark, good + [copy, mail, "too short", None]).selectExpr("*", "1 AS kept")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        results.append({r.doc_id: r for r in docs.collect()})
        assert stage is corpus_pipeline.pack_sequences or tuple(docs.columns) == corpus_pipeline.COLUMNS
    quality, lines, near, personal, packed = results
    assert set(quality) == {0, 1, 2, 3, 4, 5}
    assert [shared in lines[i].text for i in range(4)] == [True, False, False, False]
    assert set(near) == {0, 1, 2, 3, 5}
    assert "Write to [email] soon." in personal[5].text and personal[1].text == near[1].text
    assert set(packed) == set(personal)


def test_empty_table(spark):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_documents_without_an_id_stay(spark):
    docs = documents(spark, [prose(0), prose(1), prose(1), prose(2)]).selectExpr(
        "nullif(doc_id, 3) AS doc_id", "text", "lang", "source", "n_chars")
    near = corpus_pipeline.keep_one_of_each_group(spark, docs, "").checkpoint()
    assert {(r.doc_id, r.text) for r in near.collect()} == {(0, prose(0)), (1, prose(1)), (None, prose(2))}
    assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, near, "").collect()} == {0, 1, None}
