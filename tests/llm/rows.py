"""Small document tables shared by the corpus tests. All texts are made up for the tests."""

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en"):
    """A documents table whose ids are the positions in ``texts``."""
    rows = [(i, t, lang, "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_COLUMNS)


def prose(seed, words=120):
    """Made-up sentences of ``words`` words, different for each seed."""
    import random
    pick = random.Random(seed)
    syllables = ["ba", "do", "ki", "lu", "me", "no", "ra", "si", "te", "vu"]
    out = []
    for i in range(words):
        word = "".join(pick.choice(syllables) for _ in range(pick.randint(1, 4)))
        out.append(word + ("." if i % 12 == 11 or i == words - 1 else ""))
    return " ".join(out)
