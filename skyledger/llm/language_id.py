"""Language identification with bit-sliced Bloom filters of frequent byte n-grams.

One table holds the filters of all languages side by side: each slot is a bit
mask with one bit per language. Looking an n-gram up ANDs two slots, which
returns every language that holds the n-gram at once. A document's language is
the one whose bit is set most often, after taking off the hits that its filter
gives by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import read_table

# Bounds of the training sample, for each language.
TRAINING_DOCUMENTS = 2000
TRAINING_BYTES = 16_000_000
GRAMS_PER_LANGUAGE = 20_000
SLOT_BITS = 20
UNDETERMINED = "und"

_WORD_CHARACTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; signs such as ½ and ² count as word characters but are none."""
    return any(found[0].isalpha() for found in _WORD_CHARACTER.finditer(text))


def grams(text: str) -> np.ndarray:
    """The four-byte windows of the lower-cased text, as numbers."""
    raw = np.frombuffer(f"  {text.lower()}  ".encode(), np.uint8).astype(np.uint32)
    return raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24


def _slots(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = (values * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
    second = ((values ^ values >> np.uint32(15)) * np.uint32(0x85EBCA77)) >> np.uint32(32 - SLOT_BITS)
    return first, second


@dataclass(frozen=True)
class LanguageFilters:
    """The bit-sliced table, its languages in bit order and each filter's false-positive rate."""

    languages: list[str]
    table: np.ndarray
    false_rates: np.ndarray

    @classmethod
    def of(cls, frequent: dict[str, np.ndarray]) -> "LanguageFilters":
        """Build from each language's n-grams; up to 64 languages."""
        languages = sorted(frequent)
        if len(languages) > 64:
            raise ValueError(f"{len(languages)} languages; a mask has 64 bits")
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64)
                    if len(languages) <= 8 * np.dtype(t).itemsize)
        table = np.zeros(1 << SLOT_BITS, kind)
        for bit, language in enumerate(languages):
            for slots in _slots(frequent[language]):
                table[np.unique(slots)] |= kind(1 << bit)
        filled = np.array([np.count_nonzero(table & kind(1 << b)) for b in range(len(languages))])
        return cls(languages, table, (filled / len(table)) ** 2)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of all languages' corrected hits."""
        if not self.languages or not text or not has_letter(text):
            return UNDETERMINED, 0.0
        first, second = _slots(grams(text))
        masks = self.table[first] & self.table[second]
        hits = np.array([np.count_nonzero(masks & masks.dtype.type(1 << b)) for b in range(len(self.languages))])
        shares = np.maximum(0, (hits / len(masks) - self.false_rates) / (1 - self.false_rates))
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / shares.sum()) if shares[best] > 0 else 0.0


def fit_filters(labelled: DataFrame) -> LanguageFilters:
    """Fit on ``text`` and ``lang``, from a hash-picked sample of each language's distinct texts.

    Rows with a null text or language are not used. Each language counts its
    own n-grams in one task; only its most frequent ones reach the driver.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r.lang: r.texts for r in labelled.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not counts:
        return LanguageFilters.of({})
    scale = 1_000_000
    share = F.create_map(*(F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(scale, -(-scale * TRAINING_DOCUMENTS // n)))))

    def frequent(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sizes = group["text"].str.len().cumsum()
        taken = group["text"][(sizes <= TRAINING_BYTES) | (sizes == sizes.iloc[0])]
        values, seen = np.unique(np.concatenate([grams(t) for t in taken]), return_counts=True)
        top = values[np.argsort(-seen, kind="stable")[:GRAMS_PER_LANGUAGE]]
        return pd.DataFrame({"lang": [key[0]], "grams": [top.astype(np.uint32).tobytes()]})

    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(scale)) < share[F.col("lang")])
    # Copies of a text are picked together, so one of them stands for all.
    rows = sample.select("lang", "text").distinct().groupBy("lang").applyInPandas(frequent, "lang string, grams binary")
    return LanguageFilters.of({r.lang: np.frombuffer(r.grams, np.uint32) for r in rows.collect()})


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` added, from the whole text alone.

    A null text or one without a letter gets ``und`` with score 0. Equal shares
    go to the language that sorts first. Columns of the added names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    documents = documents.drop("lang_pred", "score")
    return documents.withColumn("_found", predict("text")).select(*documents.columns, "_found.*")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, with the documents kept out of training marked."""
    documents = read_table(spark, folder, "documents")
    filters = fit_filters(documents.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    return identify_languages(documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"),
                              filters).drop("text")
