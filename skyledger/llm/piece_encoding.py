"""SentencePiece encoding and decoding: the best unigram segmentation over a double-array trie.

Spaces become markers at the start of words, and no piece spans the end of a
word, so each word is segmented on its own. The Viterbi search runs over all
distinct words of a batch at once, as array operations, and each word's result
is reused. Characters that no piece covers fall back to byte pieces, so
decoding restores every text exactly.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import read_table

MARKER = "▁"
CACHED_WORDS = 400_000
TEXTS_AT_ONCE = 1000
UNKNOWN_PENALTY = 10.0
_WORD = re.compile(" *[^ ]+| +")


class DoubleArrayTrie:
    """Byte strings in two flat arrays: the child of state s by byte b is base[s] + b if check agrees."""

    def __init__(self, words: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for word, value in words.items():
            node = 0
            for b in word:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                node = children[node][b]
            ends[node] = value
        size = 4 * len(children) + 1024
        base, check, value = [size - 256] * size, [-1] * size, [-1] * size
        place, check[0] = {0: 0}, 0
        # Where the search for room starts, by number of children: wide nodes skip the dense part.
        hints = [1] * 257
        for node, below in enumerate(children):
            at = place.pop(node)
            value[at] = ends.get(node, -1)
            if not below:
                continue
            start, first = hints[len(below)], min(below)
            while check[start + first] != -1 or any(check[start + b] != -1 for b in below):
                start += 1
            hints[len(below)] = start
            base[at] = start
            for b, child in below.items():
                check[start + b] = at
                place[child] = start + b
        base, check, value = (np.array(a, np.int32) for a in (base, check, value))
        self.base, self.check, self.value = base, check, value


@dataclass
class PieceModel:
    """Pieces, their log scores and the byte pieces; encodes words and decodes ids."""

    pieces: list[bytes]
    scores: np.ndarray
    usable: np.ndarray
    byte_ids: np.ndarray
    known: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.trie = DoubleArrayTrie({p: i for i, p in enumerate(self.pieces) if self.usable[i]})
        self.unknown = float(self.scores[self.usable].min()) - UNKNOWN_PENALTY

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a SentencePiece model file.

        Byte-pair vocabularies store merge ranks instead of log probabilities;
        rank r then scores as the r-th most frequent of a Zipf distribution.
        """
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        usable = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in ids])
        text = [model.id_to_piece(i) for i in ids]
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(model.is_byte(int(i)) for i in byte_ids):
            raise ValueError("the model has no byte pieces")
        pieces = [bytes([int(t[3:5], 16)]) if model.is_byte(i) else b"" if not usable[i]
                  else t.replace(MARKER, " ").encode() for i, t in zip(ids, text)]
        if any(re.search(b"[^ ] ", p) for p in pieces):
            raise ValueError("a piece spans the end of a word")
        scores = np.array([model.get_score(i) for i in ids])
        if (scores[usable] == np.round(scores[usable])).all():
            scores = -np.log1p(-scores) - np.log(np.log(usable.sum() + 1))
        return cls(pieces, scores, usable, byte_ids)

    def segment(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word's segmentation with the highest total score.

        Of equal totals, the one whose last piece starts first wins.
        """
        n, lengths = len(words), np.array([len(w) for w in words])
        longest = int(lengths.max())
        text = np.frombuffer(b"".join(w.ljust(longest, b"\0") for w in words), np.uint8).reshape(n, longest)
        best = np.full((n, longest + 5), -np.inf)
        best[:, 0] = 0
        piece, origin = np.full((n, longest + 5), -1, np.int32), np.zeros((n, longest + 5), np.int32)
        base, check, value = self.trie.base, self.trie.check, self.trie.value

        def offer(rows, end, score, start, ids):
            better = score > best[rows, end]
            rows = rows[better]
            end = end[better] if isinstance(end, np.ndarray) else end
            best[rows, end], origin[rows, end] = score[better], start
            piece[rows, end] = ids[better] if isinstance(ids, np.ndarray) else ids

        for start in range(longest):
            rows = np.flatnonzero((lengths > start) & (best[:, start] > -np.inf))
            if not len(rows):
                continue
            lead = text[rows, start]
            width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            offer(rows, start + width, best[rows, start] + self.unknown, start, -1)
            state = np.zeros(len(rows), np.int32)
            for at in range(start, longest):
                nxt = base[state] + text[rows, at]
                on = (check[nxt] == state) & (lengths[rows] > at)
                rows, state = rows[on], nxt[on]
                if not len(rows):
                    break
                ends = value[state] >= 0
                if ends.any():
                    ids = value[state[ends]]
                    offer(rows[ends], at + 1, best[rows[ends], start] + self.scores[ids], start, ids)
        out = []
        for i, word in enumerate(words):
            end, ids = len(word), []
            while end:
                start, found = origin[i, end], piece[i, end]
                ids += [found] if found >= 0 else self.byte_ids[list(word[start:end])][::-1].tolist()
                end = start
            out.append(np.array(ids[::-1], np.int32))
        return out

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [_WORD.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = sorted({w for words in split for w in words} - self.known.keys(), key=len)
        at = 0
        while at < len(new):  # words of like length together, in blocks of bounded memory
            size = next(s for s in (4096, 512, 64, 8, 1)
                        if s == 1 or s * len(new[min(at + s, len(new)) - 1]) <= 500_000)
            block = new[at:at + size]
            self.known.update(zip(block, (x.tobytes() for x in self.segment([w.encode() for w in block]))))
            at += size
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: bytes joined, markers as spaces, the leading marker taken off."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))[1:].decode(errors="replace")


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``documents`` with ``piece_ids`` added: the ids of the whole text.

    A null text gives null, an empty one no ids. Other columns pass through.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            whole = [t or "" for t in texts]
            ids = [i for at in range(0, len(whole), TEXTS_AT_ONCE)
                   for i in shared.value.encode_batch(whole[at:at + TEXTS_AT_ONCE])]
            yield pd.Series([None if t is None else i for t, i in zip(texts, ids)], dtype=object)

    return documents.withColumn("piece_ids", encode("text"))


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with ``decoded`` added: the text of ``piece_ids``, null for null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(lambda x: None if x is None else shared.value.decode(x))

    return encoded.withColumn("decoded", decode("piece_ids"))


def encoding_summary(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Piece count and checksum of each document, and whether decoding gives its text back.

    Encoding and decoding share one pass, so the ids never leave the task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                texts = [t or "" for t in part["text"]]
                ids = shared.value.encode_batch(texts)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(), "n_pieces": [len(i) for i in ids],
                    "ids_crc32": [zlib.crc32(i.astype("<u4").tobytes()) for i in ids],
                    "restored": [shared.value.decode(i) == t for i, t in zip(ids, texts)]})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        summarize, "doc_id long, n_pieces long, ids_crc32 long, restored boolean")


def run_piece_encoding(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The encoding of each document in figures.

    ``model_path`` defaults to the 32k model in the folder named by ``TOKENIZER_DIR``.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding_summary(read_table(spark, folder, "documents"), PieceModel.load(path))
