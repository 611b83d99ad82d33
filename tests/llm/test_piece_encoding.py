import os
import random

import pytest

from skyledger.llm.piece_encoding import PieceModel, decode_pieces, encode_pieces, run_piece_encoding
from tests.llm.rows import documents
from tests.support import data_dir


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def best_total(model, text):
    """The highest total score of any segmentation, by trying every piece at every character."""
    scores = {model.pieces[i].decode(): model.scores[i] for i in range(len(model.pieces)) if model.usable[i]}
    best = [0.0] + [-1e300] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = max([best[end - 1] + scores.get(text[end - 1], model.unknown)]
                        + [best[s] + scores[text[s:end]] for s in range(max(0, end - 20), end) if text[s:end] in scores])
    return best[-1]


def total(model, ids):
    """The score of a segmentation without byte pieces."""
    return sum(model.scores[i] for i in ids)


def test_segmentation_is_the_best_one(model):
    pick = random.Random(3)
    texts = ["".join(pick.choice("theran int osé.") for _ in range(pick.randint(1, 30))) for _ in range(300)]
    for text, ids in zip(texts, model.encode_batch(texts)):
        assert total(model, ids) == pytest.approx(best_total(model, " " + text))


def test_every_text_comes_back(model):
    texts = ["", " ", "  a  b ", "▁x ▁", "日本\U0001f600\x00\n\ttab", "a" * 3000, "x " * 50_000, "<s> <0x41>"]
    assert [model.decode(i) for i in model.encode_batch(texts)] == texts


def test_jobs(spark, model):
    table = documents(spark, [None, "", "the end", "the end"]).selectExpr("*", "1 AS decoded")
    rows = sorted(decode_pieces(encode_pieces(table, model), model).collect())
    assert [r.decoded for r in rows] == [None, "", "the end", "the end"]
    assert rows[2].piece_ids == rows[3].piece_ids
    assert encode_pieces(documents(spark, []), model).count() == 0
    result = run_piece_encoding(spark, data_dir("sf0.001"))
    assert result.where("restored").count() == result.count() > 0
