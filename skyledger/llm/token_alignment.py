"""Alignment of two tokenizers over a corpus: where tokens overlap, and how usual each pair is.

Each document is encoded by both tokenizers, and tokens that share bytes are
linked. Neither tokenizer joins words, so a word is encoded and aligned once and
its result serves all places where it stands. How many documents link a pair of ids is counted outside memory: every
encoding task writes its records (pair, document, links) as compressed runs,
split by the first tokenizer's id and sorted by pair. Counting tasks merge the
runs of a part with a heap and see each pair once, in order of its first id, so
the most usual partners are known as soon as an id is done. The counts then go
back over the same runs, and each run returns one sum for each of its documents.

A usual token fills no task of its own: within a run its documents are counted
before anything is shuffled, and runs are merged in groups of bounded number.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.session import new_work_folder
from skyledger.sources.tables import read_table

PARTS = 32
RUNS_AT_ONCE = 32
# A run ends after this many documents or bytes of text, whichever comes first.
RUN_DOCUMENTS = 4096
RUN_BYTES = 16_000_000
TEXTS_AT_ONCE = 256
WORDS_AT_ONCE = 500
# A task forgets the words it knows when they are more than this, in number or in characters.
KNOWN_WORDS, KNOWN_CHARACTERS = 150_000, 8_000_000
ID_BITS = 20

DOCUMENT_COLUMNS = ("run long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                    "groups_sha256 string")


@dataclass
class Tokenizers:
    """A byte-level tokenizer file (A) and a SentencePiece model file (B), loaded where they are used.

    The files' contents travel with the object, so tasks need no shared folder.
    """

    a_file: bytes = field(repr=False)
    b_file: bytes = field(repr=False)

    @classmethod
    def load(cls, a_path: str, b_path: str) -> "Tokenizers":
        with open(a_path, "rb") as a, open(b_path, "rb") as b:
            return cls(a.read(), b.read())

    def __getstate__(self):
        return {"a_file": self.a_file, "b_file": self.b_file}

    @cached_property
    def _a(self):
        from tokenizers import Tokenizer
        found = Tokenizer.from_str(self.a_file.decode())
        found.encode_special_tokens = True
        return found

    @cached_property
    def _b(self):
        import sentencepiece
        return sentencepiece.SentencePieceProcessor(model_proto=self.b_file)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        """The bytes of each id of A. Its entries write bytes that do not print as characters from 256 on."""
        printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in printed]
        byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = json.loads(self.a_file)
        special = {t["id"]: t["content"].encode() for t in vocabulary["added_tokens"]}
        entries = {i: bytes(map(byte_of.__getitem__, t)) for t, i in vocabulary["model"]["vocab"].items()
                   if i not in special} | special
        return [entries.get(i, b"") for i in range(max(entries) + 1)]

    @cached_property
    def b_bytes(self) -> list[bytes]:
        """The bytes of each id of B."""
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(pieces)]

    @cached_property
    def keep_words_apart(self) -> bool:
        """Whether no entry of either side reaches from a word over the space behind it."""
        return not any(re.search(r"\S ", entry.decode(errors="replace")) for entry in chain(self.a_bytes, self.b_bytes))

    @cached_property
    def aligner(self) -> "WordAligner":
        """Kept with the tokenizers, so that later tasks of a worker find its words known."""
        return WordAligner(self)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each text by A, after a space, and by B, which adds a space itself."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        a = [e.ids for e in self._a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        return a, self._b.encode(texts, num_threads=1)


@dataclass
class Aligned:
    """Several texts' tokens, text after text. ``*_before`` count what lies before each text's end."""

    a: np.ndarray
    b: np.ndarray
    a_before: np.ndarray
    b_before: np.ndarray
    group_of_a: np.ndarray
    group_of_b: np.ndarray
    groups_before: np.ndarray
    links: np.ndarray
    links_before: np.ndarray


def align(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, text_ends: np.ndarray) -> Aligned:
    """Link the tokens of texts that both tokenizers cover byte for byte.

    ``text_ends`` counts the bytes before the first text and up to each text's end.

    ``links`` pairs the places of overlapping tokens. Between two neighbouring
    token ends, of either side, lies exactly one pair. Ends are marked in one
    array over all bytes, so running counts of the marks give all places.
    """
    a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    a_before, b_before = (np.searchsorted(ends, text_ends, "right") for ends in (a_ends, b_ends))
    of_a, of_b = np.zeros((2, int(a_ends[-1]) + 1 if len(a) else 1), bool)
    of_a[a_ends], of_b[b_ends] = True, True
    ends, groups = np.flatnonzero(of_a | of_b), np.cumsum(of_a & of_b)
    links = np.stack([np.cumsum(side)[ends] - side[ends] for side in (of_a, of_b)])
    return Aligned(a, b, a_before, b_before, groups[a_ends] - (of_a & of_b)[a_ends],
                   groups[b_ends] - (of_a & of_b)[b_ends], groups[text_ends], links,
                   np.cumsum(of_a | of_b)[text_ends])


@cache
def _marked_ids(size: int) -> list[str]:
    """Each id behind a comma, then each behind a bar, a semicolon and a line end."""
    return [mark + str(i) for mark in ",|;\n" for i in range(size)]


def written_groups(found: Aligned) -> list[bytes]:
    """Each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    out = np.full(len(found.a_before) - 1, b"", object)
    if not len(found.a):
        return out.tolist()
    size = 1 << int(max(found.a.max(), found.b.max())).bit_length()
    a_in, b_in = (np.cumsum(np.bincount(g, minlength=found.groups_before[-1])) for g in (found.group_of_a, found.group_of_b))
    written = np.empty(len(found.a) + len(found.b), np.int64)
    # A group's A ids follow all earlier groups, and its B ids follow its A ids.
    written[np.arange(len(found.a)) + np.append(0, b_in)[found.group_of_a]] = (
        found.a + 2 * size * (np.diff(found.group_of_a, prepend=-1) > 0))
    written[np.arange(len(found.b)) + a_in[found.group_of_b]] = (
        found.b + size * (np.diff(found.group_of_b, prepend=-1) > 0))
    starts = found.a_before + found.b_before
    filled = np.diff(starts) > 0
    written[starts[:-1][filled]] += size
    out[filled] = "".join(map(_marked_ids(size).__getitem__, written.tolist()))[1:].encode().split(b"\n")
    return out.tolist()


class WordAligner:
    """Aligns texts word by word, and keeps what it found for each word.

    Texts are cut before single spaces between other characters. No token
    crosses these places, so both sides have a token end there. ``counts`` are
    the tokens of A and of B, the groups and the links of each known word.
    """

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in side]) for side in (tokenizers.a_bytes, tokenizers.b_bytes))
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.counts, self.pairs, self.characters = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), 0

    def _learn(self, words: list[str]) -> None:
        # Many words are encoded as one text, but not those with white space at an edge.
        edged = [w for w in words if w[0].isspace() or w[-1].isspace()] if self.tokenizers.keep_words_apart else words
        plain = list({*words}.difference(edged))
        runs = [plain[i:i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)] + [[w] for w in edged]
        words, sizes, a_ids, b_ids = [], [0], [], []
        while runs:
            again = []
            for run, *ids in zip(runs, *self.tokenizers.encode([" ".join(r) for r in runs])):
                text = " " + " ".join(run)
                whole = all(b"".join(map(side.__getitem__, i)) == text.encode() for side, i in
                            zip((self.tokenizers.a_bytes, self.tokenizers.b_bytes), ids))
                if len(run) > 1 and not whole:
                    again += [[w] for w in run]
                    continue
                words += run
                sizes += [whole * (1 + len(w.encode())) for w in run]
                if whole:
                    a_ids += ids[0]
                    b_ids += ids[1]
            runs = again
        found = align(np.array(a_ids, np.int64), np.array(b_ids, np.int64), self.a_sizes, self.b_sizes, np.cumsum(sizes))
        self.codes.update(zip(words, range(len(self.codes), len(self.codes) + len(words))))
        self.groups += written_groups(found)
        self.counts = np.concatenate([self.counts, np.stack([np.diff(x) for x in (
            found.a_before, found.b_before, found.groups_before, found.links_before)], 1)])
        self.pairs = np.concatenate([self.pairs, found.a[found.links[0]] << ID_BITS | found.b[found.links[1]]])
        self.characters += sum(map(len, words))

    def _codes(self, words: list[list[str]]) -> list[int]:
        every = list(chain.from_iterable(words))
        new = list({*every}.difference(self.codes))
        if self.codes and (len(self.codes) + len(new) > KNOWN_WORDS
                           or self.characters + sum(map(len, new)) > KNOWN_CHARACTERS):
            self._forget()
            new = list({*every})
        if new:
            self._learn(new)
        return list(map(self.codes.__getitem__, every))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """The four counts and the digest of groups of each text, and the linked pairs of all texts in turn."""
        apart = self.tokenizers.keep_words_apart
        words = [(re.split(r"(?<=\S) (?=\S)", t) if apart else [t]) if t else [] for t in texts]
        codes = self._codes(words)
        ends = np.cumsum([0] + [len(w) for w in words])
        # A text with a word that does not come back byte for byte is judged as a whole.
        broken = {int(i) for i in np.searchsorted(ends, np.flatnonzero(self.counts[codes, 0] == 0), "right") - 1}
        if any(len(words[i]) > 1 for i in broken):
            words = [[t] if i in broken else w for i, (t, w) in enumerate(zip(texts, words))]
            codes, ends = self._codes(words), np.cumsum([0] + [len(w) for w in words])
        counts, bounds = self.counts[codes], ends.tolist()
        written = [b";".join(map(self.groups.__getitem__, codes[s:e])) for s, e in zip(bounds, bounds[1:])]
        last = np.cumsum(self.counts[:, 3])[codes]
        links = counts[:, 3]
        at = np.repeat(last - np.cumsum(links), links) + np.arange(links.sum())
        return (np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(counts, 0)])[ends], axis=0),
                [hashlib.sha256(w).hexdigest() if w else "" for w in written], self.pairs[at])


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Arrays as one zstd frame, each behind its type and length."""
    import zstandard
    heads = json.dumps([(x.dtype.str, len(x)) for x in arrays]).encode()
    return zstandard.ZstdCompressor(level=1).compress(
        b"".join([len(heads).to_bytes(4, "little"), heads, *(x.tobytes() for x in arrays)]))


def unpack_arrays(data: bytes) -> list[np.ndarray]:
    """What ``pack_arrays`` wrote."""
    import zstandard
    raw = zstandard.ZstdDecompressor().decompress(data)
    at, out = 4 + int.from_bytes(raw[:4], "little"), []
    for kind, size in json.loads(raw[4:at]):
        out.append(np.frombuffer(raw, kind, size, at))
        at += out[-1].nbytes
    return out


def encode_runs(documents: DataFrame, tokenizers: Tokenizers, parts: int = PARTS) -> DataFrame:
    """Encode every text once. Rows are documents (``part`` null), or the compressed runs of one part.

    Texts that are null or empty, or that a tokenizer does not give back byte
    for byte, have no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizers)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = shared.value.aligner
        # Runs are numbered within the task, so a repeated task writes the same numbers.
        run, place, size = TaskContext.get().partitionId() << 24, 0, 0
        pairs, places, links = [], [], []

        def finish():
            pair, at, n = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (pairs, places, links))
            part = (pair >> ID_BITS) % parts
            order = np.lexsort((at, pair, part))
            pair, at, n, part = pair[order], at[order], n[order], part[order]
            blocks = []
            for p in np.unique(part):
                start, end = np.searchsorted(part, [p, p + 1])
                distinct, firsts = np.unique(pair[start:end], return_index=True)
                holders = np.diff(np.append(firsts, end - start))
                blocks.append((run, int(p), pack_arrays(distinct, holders.astype(np.uint32),
                                                        at[start:end].astype(np.uint32), n[start:end].astype(np.uint32))))
            pairs.clear(), places.clear(), links.clear()
            return pd.DataFrame(blocks, columns=["run", "part", "records"])

        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[first:first + TEXTS_AT_ONCE]
                texts = [t or "" for t in rows["text"]]
                counts, digests, pair = aligner.align(texts)
                numbers = np.arange(place, place + len(texts))
                yield pd.DataFrame({
                    "run": run, "place": numbers, "doc_id": rows["doc_id"].to_numpy(), "n_a": counts[:, 0],
                    "n_b": counts[:, 1], "n_groups": counts[:, 2], "n_links": counts[:, 3], "groups_sha256": digests})
                owner = np.repeat(numbers, counts[:, 3])
                order = np.lexsort((owner, pair))
                pair, owner = pair[order], owner[order]
                new = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
                pairs.append(pair[new]), places.append(owner[new]), links.append(np.diff(np.append(new, len(pair))))
                place, size = place + len(texts), size + sum(map(len, texts))
                if place >= RUN_DOCUMENTS or size >= RUN_BYTES:
                    yield finish()
                    run, place, size = run + 1, 0, 0
        if place:
            yield finish()

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["run", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "part", "records"]
        for frame in encode(batches):
            yield pd.DataFrame({c: frame[c].astype(object) if c in frame else pd.Series([None] * len(frame), dtype=object)
                                for c in names})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        complete, DOCUMENT_COLUMNS + ", part int, records binary")


def merge_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """How many documents of these runs hold each pair: a heap merge that sees each pair's runs together."""
    sides = [unpack_arrays(r)[:2] for r in runs["records"]]
    pairs, counts = [], []
    for pair, holders in heapq.merge(*(zip(p.tolist(), n.tolist()) for p, n in sides)):
        if pairs and pairs[-1] == pair:
            counts[-1] += holders
        else:
            pairs.append(pair)
            counts.append(holders)
    return pd.DataFrame({"part": runs["part"].iloc[0] if len(runs) else 0, "pair": pairs, "holders": counts})


def return_counts(runs: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """For each run the sums of its documents, as packed arrays: links of a best pair, and counts over links."""
    totals = totals.sort_values("pair")
    pairs, counts, best = (totals[c].to_numpy() for c in ("pair", "holders", "best"))
    out = []
    for run, records in runs[["run", "records"]].itertuples(index=False, name=None):
        distinct, holders, places, links = unpack_arrays(records)
        at = np.repeat(np.searchsorted(pairs, distinct), holders)
        places, links = places.astype(np.int64), links.astype(np.int64)
        sums = np.zeros((2, places.max() + 1), np.int64)
        np.add.at(sums[0], places, links * best[at])
        np.add.at(sums[1], places, links * counts[at])
        out.append((run, pack_arrays(*sums)))
    return pd.DataFrame(out, columns=["run", "sums"])


def add_sums(parts: pd.DataFrame) -> pd.DataFrame:
    """The sums of one run's documents over all parts."""
    arrays = [unpack_arrays(s) for s in parts["sums"]]
    total = np.zeros((2, max(len(a) for a, _ in arrays)), np.int64)
    for best, counts in arrays:
        total[0, :len(best)] += best
        total[1, :len(counts)] += counts
    return pd.DataFrame({"run": parts["run"].iloc[0], "place": np.arange(total.shape[1]),
                         "n_best": total[0], "count_sum": total[1]})


def align_tokenizers(documents: DataFrame, tokenizers: Tokenizers, parts: int = PARTS) -> tuple[DataFrame, DataFrame]:
    """Documents with their alignment, and the corpus-wide pairs of ids.

    The first table has ``doc_id``, tokens of each side (``n_a``, ``n_b``),
    ``n_groups`` between common token ends, ``n_links`` of overlapping tokens,
    ``n_best`` links to the most usual partner of their A id, ``count_sum`` over
    all links and ``groups_sha256``. The second one has ``a_id``, ``b_id``, the
    number of documents that link them, and whether that is the A id's highest.

    Documents without tokens have zeros and an empty digest. Repeated rows
    count as documents of their own, and other columns are ignored.
    """
    spark = documents.sparkSession
    work = new_work_folder(spark, "token-alignment")
    encode_runs(documents, tokenizers, parts).withColumn("is_run", F.col("part").isNotNull()).write.partitionBy(
        "is_run").parquet(f"{work}/encoded")
    encoded = spark.read.schema(DOCUMENT_COLUMNS + ", part int, records binary, is_run boolean").parquet(f"{work}/encoded")
    texts = encoded.where("NOT is_run")
    n_groups = encoded.where("is_run").select("run").distinct().count() // RUNS_AT_ONCE + 1
    runs = encoded.where("is_run").select(
        "run", "part", "records", F.pmod(F.xxhash64("run"), F.lit(n_groups)).cast("int").alias("batch"))

    counted = runs.groupBy("part", "batch").applyInPandas(merge_runs, "part int, pair long, holders long")
    a_id = F.shiftright("pair", ID_BITS)
    (counted.groupBy("part", "pair").agg(F.sum("holders").alias("holders"))
     .withColumn("best", F.col("holders") == F.max("holders").over(Window.partitionBy("part", a_id)))
     .write.parquet(f"{work}/pairs"))
    pairs = spark.read.schema("part int, pair long, holders long, best boolean").parquet(f"{work}/pairs")

    everywhere = pairs.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    sums = (runs.groupBy("part", "batch").cogroup(everywhere.groupBy("part", "batch"))
            .applyInPandas(return_counts, "run long, sums binary")
            .groupBy("run").applyInPandas(add_sums, "run long, place int, n_best long, count_sum long"))
    none = F.lit(0).cast("long")
    aligned = texts.join(sums, ["run", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
    return aligned, pairs.select(a_id.alias("a_id"), F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)).alias("b_id"),
                                 F.col("holders").alias("documents"), "best")


def run_token_alignment(spark: SparkSession, folder: str, a_path: str | None = None,
                        b_path: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer align in each document.

    The paths default to files in the folder named by ``TOKENIZER_DIR``.
    """
    home = os.environ.get("TOKENIZER_DIR", "")
    tokenizers = Tokenizers.load(a_path or os.path.join(home, "byte_bpe_50k.json"),
                                 b_path or os.path.join(home, "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, folder, "documents"), tokenizers)[0]
