import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.personal_data import (_digits, all_spans, find_personal_data, joined, luhn, redact,
                                         redact_documents, strict_spans)
from tests.llm.rows import documents


def plain_spans(text):
    """The strict formats by their plain patterns."""
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    found = [("email", *m.span()) for m in re.finditer(email, text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 16 <= len(_digits(m[0])) <= 19 and luhn(_digits(m[0]))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 8 <= len(_digits(m[0])) <= 15]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "1", "255", "0", "4111111111111111", "+", " ", "-",
                                 "(", "_", "é", "\n", "12"]), max_size=30).map("".join))
def test_strict_spans_match_plain_patterns(text):
    assert strict_spans(text) == plain_spans(text)


def test_method_adds_spans_and_leaves_ordinary_numbers():
    # Made-up numbers and addresses.
    glued = "uno 4111111111111111 5500005555555559 dos"
    assert strict_spans(glued) == []
    assert joined(all_spans(glued, [])) == "card:4:20,card:21:37"
    spelled = "mail jan.doe [at] example [dot] org now"
    assert redact(spelled, all_spans(spelled, [])) == "mail [email] now"
    national = "call (212) 555-0187 today"
    assert redact(national, all_spans(national, [])) == "call [phone] today"
    for clean in ("invoice 2024-118-2231 due", "pages 110-118 and 220", "in 1999 2004 2010", "v 10.2.3", "score 12 345 678"):
        assert all_spans(clean, strict_spans(clean)) == []


def test_rows_of_the_job(spark):
    long = "x" * 200_000 + " a@b.co " + "9" * 100_000  # very long runs
    texts = [None, "", "write to me@site.org or +1 (212) 555-0187", "me@site.org", "me@site.org", long]
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, texts).selectExpr("*", "1 AS spans")).collect()}
    assert rows[0].spans == rows[1].spans == "" and rows[0].redacted is None
    assert rows[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert (rows[2].n_email, rows[2].n_phone, rows[2].redacted) == (1, 1, "write to [email] or [phone]")
    assert rows[3][1:] == rows[4][1:]
    assert rows[5].n_email == 1
    assert find_personal_data(documents(spark, [])).count() == 0
    clean = redact_documents(documents(spark, texts)).where("doc_id = 3").first()
    assert (clean.text, clean.n_chars, clean.source) == ("[email]", 7, "made-up")
