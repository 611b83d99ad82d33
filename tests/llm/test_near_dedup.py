import re

from skyledger.llm.near_dedup import link_near_duplicates, run_near_dedup
from tests.llm.rows import documents, prose
from tests.support import data_dir


def expected(texts):
    """Shingle counts and groups by comparing every pair of documents that share a shingle."""
    sets, holders = {}, {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    group = {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i in texts:
        for j in {j for s in sets[i] for j in holders[s] if j > i}:
            shared = len(sets[i] & sets[j])
            if 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in texts}


def test_given_documents(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect()}
    rows = run_near_dedup(spark, data_dir("sf0.01")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected(texts)


def test_odd_documents_and_a_large_group(spark):
    base = prose(1, 200).split()
    near = [" ".join(base[:i] + [f"changed{i}"] + base[i + 1:]) for i in range(0, 190, 5)]
    chain = [" ".join(f"w{j}" for j in range(i * 12, i * 12 + 120)) for i in range(12)]
    texts = [None, "", " \n", "a b", "A\tb", "one two three four five", prose(2), prose(2)] + near + chain
    rows = link_near_duplicates(documents(spark, texts).selectExpr("*", "1 AS rep", "2 AS value")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected(dict(enumerate(texts)))
    assert link_near_duplicates(documents(spark, [])).count() == 0
