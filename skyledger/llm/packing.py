"""Packs documents into token sequences with lexically related neighbours side by side.

A window starts with a seed document. A BM25 index returns the unused documents
most like it, and they fill the window in order of score. A document that does
not fit is cut, and its rest seeds another window, so windows are full.

The index is sharded. A tree of splits, fitted on a sample, puts all documents
into an order in which similar ones stand close together. Each shard holds a
bounded run of that order and is searched and packed by one task, so the work
grows in proportion to the number of documents. Term weights and the mean
length are those of all documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import new_work_folder
from skyledger.sources.tables import read_table

WINDOW = 2048
END_ID = 1
K1, B = 1.2, 0.75  # BM25 constants
# A shard ends at so many documents, or earlier at so many tokens.
SHARD_DOCUMENTS, SHARD_TOKENS = 4096, 16_000_000
# Seeds that are compared with a shard at once, and neighbours that a seed fetches at a time.
SEEDS, NEIGHBOURS = 512, 32
# The splits are fitted on about so many documents and give 2 ** DEPTH groups.
SAMPLE_DOCUMENTS, DEPTH, AXES = 8192, 8, 48
CACHED_WORDS = 1_000_000
WORDS_PER_CALL = 128
SEPARATOR = "~"


class WordTokenizer:
    """A tokenizer whose pieces never cross white space, with its results kept per word.

    ``known`` holds the words, and ``ids`` their ids one after another up to ``ends``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.inner = Tokenizer.from_file(path)
        if self.inner.get_vocab_size() > 1 << 16:
            raise ValueError("ids must fit 16 bits")
        self.separator = self._ids(self.inner, SEPARATOR)
        # Words of a-z need no more than the model. Their last piece carries the suffix, if the model has one.
        self.letters = Tokenizer(self.inner.model)
        self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.suffix = self.inner.model.end_of_word_suffix
        self.last = np.zeros(1 << 16, bool)
        self.last[[i for t, i in self.inner.get_vocab().items() if self.suffix and t.endswith(self.suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.ends = pa.array([], pa.large_string()), np.zeros(0, "<u2"), np.zeros(0, np.int64)

    @staticmethod
    def _ids(tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u2")

    def _learn(self, words: pa.Array) -> None:
        """Many words are encoded in one call."""
        simple = pc.match_substring_regex(words, "^[a-z]+$" if self.suffix else "^$")
        letters, others = words.filter(simple), words.filter(pc.invert(simple)).to_pylist()
        found, sizes = [self.ids], [np.diff(self.ends, prepend=0)]
        for at in range(0, len(letters), WORDS_PER_CALL):
            found.append(self._ids(self.letters, " ".join(letters[at:at + WORDS_PER_CALL].to_pylist())))
            sizes.append(np.diff(np.flatnonzero(self.last[found[-1]]), prepend=-1))
        # The others stand apart by a separator that none of them holds.
        plain, odd = ([w for w in others if (SEPARATOR in w) == held] for held in (False, True))
        for at in range(0, len(plain), WORDS_PER_CALL):
            ids = self._ids(self.inner, f" {SEPARATOR} ".join([*plain[at:at + WORDS_PER_CALL], ""]))
            apart = ids == self.separator[0]
            found.append(ids[~apart])
            sizes.append(np.diff(np.flatnonzero(apart), prepend=-1) - 1)
        for word in odd:
            found.append(self._ids(self.inner, word))
            sizes.append(np.array([len(found[-1])]))
        self.known = pa.concat_arrays([self.known, letters, pa.array(plain + odd, pa.large_string())])
        self.ids, self.ends = np.concatenate(found), np.cumsum(np.concatenate(sizes))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The 16-bit ids of each text."""
        # The vocabulary is lower case, so A-Z can be lowered before the look-up.
        lower = pc.replace_substring(pc.ascii_lower(pa.array(texts, pa.large_string())), "\n", " ")
        # Letters and marks never share a piece, so "word." and "word," need not be words of their own.
        split = pc.split_pattern(pc.replace_substring_regex(lower, "([a-z])([.,])", r"\1 \2"), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        place = pc.index_in(words, self.known)
        if place.null_count and len(self.known) + place.null_count > CACHED_WORDS:
            self._forget()
            place = pa.nulls(len(words), pa.int32())
        if place.null_count:
            start = len(self.known)
            self._learn(words.filter(place.is_null()))
            place = pc.coalesce(place, pc.add(pc.index_in(words, self.known[start:]), pa.scalar(start, pa.int32())))
        sizes, code = np.diff(self.ends, prepend=0), place.to_numpy()[coded.indices.to_numpy()]
        # Every word of the texts is replaced by its run of ids.
        length = sizes[code]
        ends = np.cumsum(length)
        runs = np.repeat(self.ends[code] - ends, length)
        bounds = np.append(0, ends)[split.offsets.to_numpy()]
        return np.split(self.ids[runs + np.arange(len(runs))], bounds[1:-1])


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that later tasks find its words known."""
    return WordTokenizer(path)


def encoded(texts: pd.Series, tokenizer_path: str) -> Iterator[np.ndarray]:
    """The ids of each whole text and the end id; null counts as empty."""
    tokenizer, waiting, size = _tokenizer(tokenizer_path), [], 0
    for number, text in enumerate(texts, 1):
        waiting.append(text or "")
        size += len(waiting[-1])
        if size > 8_000_000 or number == len(texts):
            yield from (np.append(ids, np.array([END_ID], "<u2")) for ids in tokenizer.encode(waiting))
            waiting, size = [], 0


class TermCounts(NamedTuple):
    """The length and number of distinct terms of each document, and all documents' terms with their counts."""

    lengths: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, documents: list[np.ndarray]) -> "TermCounts":
        found = [np.unique(d, return_counts=True) for d in documents]
        return cls(np.array([len(d) for d in documents], np.int64), np.array([len(t) for t, _ in found], np.int64),
                   np.concatenate([t for t, _ in found]).astype(np.int64), np.concatenate([c for _, c in found]))


class Corpus(NamedTuple):
    """What BM25 needs to know of all documents: their number, mean length and the weight of each term."""

    documents: int
    mean_length: float
    rarity: np.ndarray

    @classmethod
    def of(cls, documents: int, tokens: int, holders: np.ndarray) -> "Corpus":
        return cls(documents, tokens / documents, np.log1p((documents - holders + 0.5) / (holders + 0.5)))

    def weights(self, found: TermCounts) -> np.ndarray:
        """What each term of each document adds to the document's score."""
        norm = np.repeat(K1 * (1 - B + B * found.lengths / self.mean_length), found.sizes)
        return self.rarity[found.terms] * found.counts * (K1 + 1) / (found.counts + norm)


class SimilarityOrder:
    """Puts documents into an order in which those with similar terms are close.

    Each document is a point, the weighted sum of random directions that stand
    for its terms. The points of a sample are halved again and again along the
    axis on which they differ most. Any document then follows these splits to
    its group, and has a place along the group's own axis.
    """

    def __init__(self, sample: TermCounts):
        self.corpus = Corpus.of(max(1, len(sample.sizes)), max(1, sample.lengths.sum()),
                                np.bincount(sample.terms, minlength=1 << 16))
        self.axes = np.zeros((2 ** (DEPTH + 1) - 1, AXES), np.float32)
        self.middle = np.zeros(len(self.axes), np.float32)
        points = self._points(sample)
        groups = {0: np.arange(len(points))}
        for node in range(len(self.axes)):
            own = groups.pop(node, np.empty(0, np.int64))
            if len(own) < 2:
                continue
            apart = points[own] - points[own].mean(0)
            self.axes[node] = np.linalg.eigh(apart.T @ apart)[1][:, -1]
            along = points[own] @ self.axes[node]
            self.middle[node] = np.median(along)
            groups[2 * node + 1], groups[2 * node + 2] = own[along <= self.middle[node]], own[along > self.middle[node]]

    def _points(self, documents: TermCounts) -> np.ndarray:
        directions, points = _directions(), np.zeros((len(documents.sizes), AXES), np.float32)
        weights = self.corpus.weights(documents).astype(np.float32)
        ends = np.cumsum(documents.sizes)
        for number, (start, end) in enumerate(zip(ends - documents.sizes, ends)):
            points[number] = weights[start:end] @ directions[documents.terms[start:end]]
        return points / np.maximum(np.linalg.norm(points, axis=1), 1e-9)[:, None]

    def places(self, documents: TermCounts) -> tuple[np.ndarray, np.ndarray]:
        """The group of each document and its place there."""
        points, node = self._points(documents), np.zeros(len(documents.sizes), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + ((points * self.axes[node]).sum(1) > self.middle[node])
        return node, (points * self.axes[node]).sum(1)


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    return np.random.default_rng(0).standard_normal((1 << 16, AXES), np.float32)


class NeighbourIndex:
    """BM25 over the documents of a shard."""

    def __init__(self, documents: TermCounts, corpus: Corpus | None = None):
        self.own = own = documents
        corpus = corpus or Corpus.of(len(own.sizes), own.lengths.sum(), np.bincount(own.terms))
        order = np.argsort(own.terms, kind="stable")
        self.docs = np.repeat(np.arange(len(own.sizes)), own.sizes)[order]
        self.weights = corpus.weights(own)[order].astype(np.float32)
        self.terms, self.starts, self.held = np.unique(own.terms[order], return_index=True, return_counts=True)
        # Terms that many documents hold are multiplied as a matrix, the others added one by one.
        self.common = self.held > len(own.sizes) // 50
        self.column = np.cumsum(self.common) - 1
        term = np.repeat(np.arange(len(self.held)), self.held)
        often = self.common[term]
        self.matrix = np.zeros((self.common.sum(), len(own.sizes)), np.float32)
        self.matrix[self.column[term[often]], self.docs[often]] = self.weights[often]

    def scores(self, seeds: np.ndarray) -> np.ndarray:
        """The score of every document of the shard (columns) for each seed (rows)."""
        ends = np.cumsum(self.own.sizes)
        held = np.concatenate([self.own.terms[ends[s] - self.own.sizes[s]:ends[s]] for s in seeds])
        at, owner = np.searchsorted(self.terms, held), np.repeat(np.arange(len(seeds)), self.own.sizes[seeds])
        often = self.common[at]
        asked = np.zeros((len(seeds), len(self.matrix)), np.float32)
        asked[owner[often], self.column[at[often]]] = 1
        score = asked @ self.matrix
        at, owner = at[~often], owner[~often]
        order = np.argsort(at, kind="stable")
        rare, first = np.unique(at[order], return_index=True)
        for term, who in zip(rare, np.split(owner[order], first[1:])):
            span = slice(self.starts[term], self.starts[term] + self.held[term])
            score[who[:, None], self.docs[span]] += self.weights[span]
        return score


class Packer:
    """Places the documents of a shard into windows.

    ``pieces`` are (document, start, length, sequence, offset). ``at`` says how
    much of each document is placed; one that was cut stays unused.
    """

    def __init__(self, lengths: np.ndarray, window: int):
        self.lengths, self.window, self.at = lengths, window, np.zeros(len(lengths), np.int64)
        self.unused, self.pieces, self.sequence, self.filled = np.ones(len(lengths), bool), [], 0, 0

    def _place(self, doc: int) -> None:
        start = int(self.at[doc])
        length = min(int(self.lengths[doc]) - start, self.window - self.filled)
        self.pieces.append((doc, start, length, self.sequence, self.filled))
        self.at[doc] += length
        self.filled += length
        self.unused[doc] = self.at[doc] < self.lengths[doc]
        if self.filled == self.window:
            self.sequence, self.filled = self.sequence + 1, 0

    def fill(self, seed: int, score: np.ndarray) -> int | None:
        """Places the seed and fills its last window by falling score; returns the document that was cut, if any."""
        while self.unused[seed]:
            self._place(seed)
        while self.filled and self.unused.any():
            free = np.flatnonzero(self.unused)
            if len(free) > NEIGHBOURS:
                free = free[np.argpartition(-score[free], NEIGHBOURS)[:NEIGHBOURS]]
            left = free[np.lexsort((free, -score[free]))].tolist()
            while left and self.filled:
                room = self.window - self.filled
                fits = next((d for d in left if self.lengths[d] - self.at[d] <= room), left[0])
                left.remove(fits)
                self._place(fits)
                if self.unused[fits]:
                    return fits
        return None

    def fill_all(self, index: NeighbourIndex) -> None:
        """Places all documents. Rests of cut ones are the next seeds, then the others in their order."""
        cut: list[int] = []
        while self.unused.any():
            free = np.flatnonzero(self.unused)
            # Few seeds ask at once when few documents are left, as most are taken as neighbours meanwhile.
            seeds = list(dict.fromkeys([*cut, *free.tolist()]))[:min(SEEDS, 1 + len(free) // 4)]
            cut = cut[len(seeds):]
            for seed, score in zip(seeds, index.scores(np.array(seeds))):
                if self.unused[seed]:
                    rest = self.fill(seed, score)
                    if rest is not None:
                        cut.append(rest)
            cut = [d for d in dict.fromkeys(cut) if self.unused[d]]

    def close(self) -> None:
        """Splits the open window into sequences whose lengths are powers of two, which need no padding."""
        if not self.filled:
            return
        last = [p for p in self.pieces if p[3] == self.sequence]
        self.pieces = [p for p in self.pieces if p[3] != self.sequence]
        sequence, filled = self.sequence, self.filled
        room = size = 1 << (filled.bit_length() - 1)
        for doc, start, length, _, _ in last:
            while length:
                taken = min(length, room)
                self.pieces.append((doc, start, taken, sequence, size - room))
                start, length, room, filled = start + taken, length - taken, room - taken, filled - taken
                if not room and filled:
                    sequence, room = sequence + 1, 1 << (filled.bit_length() - 1)
                    size = room
        self.filled = 0


def pack(documents: TermCounts, corpus: Corpus | None = None, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every token once.

    All sequences are full, except that the tokens left at the end form
    sequences whose lengths are powers of two, which need no padding either.
    """
    packer = Packer(documents.lengths, window)
    packer.fill_all(NeighbourIndex(documents, corpus))
    packer.close()
    return packer.pieces


def _fit_order(documents: DataFrame, tokenizer_path: str) -> SimilarityOrder:
    """The order of documents, fitted on a sample of about ``SAMPLE_DOCUMENTS`` of them."""
    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _stored([TermCounts.of([ids]) for ids in encoded(batch["text"], tokenizer_path)])

    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    return SimilarityOrder(_read(documents.select("text").sample(share, 0).mapInPandas(terms, _TERMS).toPandas()))


_TERMS = "length long, terms binary, counts binary"


def _stored(documents: list[TermCounts]) -> pd.DataFrame:
    return pd.DataFrame({"length": [int(d.lengths[0]) for d in documents],
                         "terms": [d.terms.astype("<u2").tobytes() for d in documents],
                         "counts": [d.counts.astype("<u4").tobytes() for d in documents]})


def _read(rows: pd.DataFrame) -> TermCounts:
    terms, counts = (np.frombuffer(b"".join(rows[name]), kind).astype(np.int64)
                     for name, kind in (("terms", "<u2"), ("counts", "<u4")))
    return TermCounts(rows["length"].to_numpy(np.int64), rows["terms"].map(len).to_numpy(np.int64) // 2, terms, counts)


def store_tokens(documents: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Write ``doc_id``, ``ids``, the terms with their counts and the place in the order of every document."""
    order = documents.sparkSession.sparkContext.broadcast(_fit_order(documents, tokenizer_path))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = list(encoded(batch["text"], tokenizer_path))
            out = _stored([TermCounts.of([i]) for i in ids])
            out["doc_id"], out["ids"] = batch["doc_id"].array, [i.tobytes() for i in ids]
            out["part"], out["place"] = order.value.places(_read(out))
            yield out

    (documents.select(F.col("doc_id").cast("long"), "text")
     .mapInPandas(encode, f"doc_id long, ids binary, {_TERMS}, part long, place double")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    return documents.sparkSession.read.parquet(folder)


def corpus_of(tokens: DataFrame) -> Corpus:
    """The statistics of all stored documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(1 << 16, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<u2"), minlength=len(held))
        yield pd.DataFrame({"term": np.flatnonzero(held), "held": held[held > 0]})

    holders = np.zeros(1 << 16, np.int64)
    for row in (tokens.select("terms").mapInPandas(count, "term long, held long")
                .groupBy("term").agg(F.sum("held").alias("held")).collect()):
        holders[row.term] = row.held
    total = tokens.agg(F.count("length").alias("documents"), F.sum("length").alias("tokens")).first()
    return Corpus.of(max(1, total.documents), total.tokens or 1, holders)


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of a task in runs that keep to the limits of a shard."""
    waiting, documents, tokens = [], 0, 0
    for batch in batches:
        start = 0
        for at, length in enumerate(batch["length"].tolist()):
            if documents and (documents == 2 * SHARD_DOCUMENTS or tokens + length > 2 * SHARD_TOKENS):
                yield pd.concat([*waiting, batch[start:at]], ignore_index=True)
                waiting, documents, tokens, start = [], 0, 0, at
            documents, tokens = documents + 1, tokens + length
        waiting.append(batch[start:])
    if documents:
        yield pd.concat(waiting, ignore_index=True)


def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """All tokens of all documents as pieces of sequences of at most 2048 tokens.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` (the piece's tokens),
    ``doc_tokens``, ``sequence_id`` and ``offset``. A null or empty text is just
    the end id. Repeated rows are packed as often as they come.
    """
    spark = documents.sparkSession
    tokens = store_tokens(documents, tokenizer_path, f"{new_work_folder(spark, 'packing')}/tokens")
    corpus = corpus_of(tokens)
    shared = spark.sparkContext.broadcast(corpus)
    # Ranges come out uneven, so a task may take up to twice a shard's size before it starts another.
    shards = int(1 + max(corpus.documents / SHARD_DOCUMENTS, corpus.documents * corpus.mean_length / SHARD_TOKENS))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 40
        for shard in _shards(batches):
            found = pack(_read(shard), shared.value)
            doc, start, length, own, offset = np.array(found, np.int64).reshape(-1, 5).T
            ids = shard["ids"].tolist()
            yield pd.DataFrame({
                "doc_id": shard["doc_id"].array[doc], "start": start, "length": length,
                "ids": [np.frombuffer(ids[d], "<u2", n, 2 * s).astype("<u4").tobytes()
                        for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())],
                "doc_tokens": shard["length"].to_numpy()[doc], "sequence_id": own + sequence, "offset": offset})
            sequence += int(own.max()) + 1

    place = ["part", "place", "row"]
    return (tokens.repartitionByRange(shards, *place).sortWithinPartitions(*place)
            .select("doc_id", "ids", "length", "terms", "counts").mapInPandas(
                pieces, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))


def packed_pieces(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of ``pack_documents`` with a checksum in place of the tokens.

    ``tokenizer_path`` defaults to the 49k word vocabulary in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces into which all documents are packed."""
    return packed_pieces(read_table(spark, folder, "documents"))
