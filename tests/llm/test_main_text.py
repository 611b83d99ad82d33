import html
import random
import re

import pytest

from skyledger.llm.main_text import BlockField, extract_main_text, labelled_page, run_main_text
from skyledger.llm.page_blocks import page_blocks
from tests.support import data_dir


@pytest.fixture(scope="module")
def field():
    return BlockField.fit()


def test_held_out_pages(field):
    pick, right, total = random.Random(99), 0, 0
    for _ in range(300):
        blocks = page_blocks(labelled_page(pick))
        labels = field.decode(blocks)
        right += sum(kept == (b.text[0] == "+") for b, kept in zip(blocks, labels))
        total += len(blocks)
    assert right / total > 0.985


def test_given_pages(spark):
    pages = {r.page_id: r for r in spark.read.parquet(data_dir("sf0.01") + "/pages.parquet").collect()}
    for r in run_main_text(spark, data_dir("sf0.01")).collect():
        body = re.search("<article>(.*)</article>", pages[r.page_id].html, re.S)[1]
        want = " ".join(html.unescape(re.sub(r"</?(?:p|h1|br)>", "\n", re.sub("</?b>", "", body))).split())
        assert (r.text, r.n_chars, r.url) == (want, len(want), pages[r.page_id].url)


def test_layouts_not_in_training(field):
    page = ("<html><head><title>T</title></head><body><div class='site-header'><a href='/'>Home</a></div>"
            "<div class='page'><div class='article'><h1>A &amp; B</h1><p>First <i>par</i>t,\n 1 &lt; 2.</p>"
            "<!-- <p>no</p> --><script>var a='<p>no</p>'</script><div class='ad-slot ad'>Buy now.</div>"
            "<p>Second part of the story.<p>Third part.</div><aside><h3>Read next</h3><p>Another story.</p></aside>"
            "<section id='comments'><p>I think this is a long and well written remark.</p></section></div>"
            "<form><label>Your name</label><button>Send</button></form><footer>&copy; us</footer></body></html>")
    blocks = page_blocks(page)
    text = " ".join(b.text for b, kept in zip(blocks, field.decode(blocks)) if kept)
    assert text == "A & B First part, 1 < 2. Second part of the story. Third part."


def test_odd_pages(spark, field):
    pages = [None, "", "<", "plain words only.", "<p>a<p", "<!-- open <p>x</p>", "<article><p>" + "word " * 200_000,
             "<div title='" * 2000, "<script>x", "<p>a</p>" * 20_000]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").selectExpr("*", "1 AS text")
    got = {r.page_id: r for r in extract_main_text(table, field).collect()}
    assert [got[i].text for i in (0, 1, 5, 8)] == [""] * 4
    assert got[6].n_chars == 999_999
    assert extract_main_text(table.limit(0), field).count() == 0
