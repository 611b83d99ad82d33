"""Line-first cleaning: judge each line, remove failures, reject documents that lose too much.

Everything here is a column expression over one document row, so the job has
no shuffle and no group of documents ever meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
BLANKS = r" \t\n\x0B\f\r"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A document must keep at least this share of its characters after line cleaning.
MIN_KEPT_SHARE = 0.5

# Phrases of site furniture; a short line holding one is not prose.
BOILERPLATE = (r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|"
               r"accept (all )?cookies|enable javascript|sign (in|up) to|log ?in to|click here|"
               r"subscribe to our|share on (facebook|twitter)|skip to (main )?content)\b")


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def failing_line(line: Column) -> Column:
    """True where a line is navigation, decoration, shouting, boilerplate or unpunctuated.

    Blank lines and short headings pass: they carry layout, not noise.
    """
    gaps = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    bars = F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))
    navigation = (bars >= 3) & (bars * 4 >= gaps)
    marks = _count_of(line, "#*$%&<>")
    decoration = (marks >= 6) & (marks >= gaps)
    shouting = (gaps >= 3) & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}")
    boilerplate = (F.length(line) < 200) & line.rlike(BOILERPLATE)
    unpunctuated = (gaps >= 12) & ~line.rlike("[.,;:!?…。！？]")
    return navigation | decoration | shouting | boilerplate | unpunctuated


def line_quality(documents: DataFrame, min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """Clean every document line by line and decide which documents stay.

    Adds to each input row: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``clean_text`` (the
    passing lines in order) and ``kept``. Input columns of those names are
    replaced; all others pass through. A null or empty text has no words, so
    it fails the base rules and is not kept. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = (documents
          .withColumn("_words", F.array_remove(F.split(text, f"[{BLANKS}]+"), ""))
          .withColumn("_lines", F.split(text, "\n"))
          .withColumn("_worded", F.filter("_lines", lambda x: x.rlike(f"[^{BLANKS}]"))))
    words = F.col("_words")
    # Windows of three words by hash; positions are only sorted where a window repeats.
    df = df.withColumn("_windows", F.when(F.size(words) < 3, F.array().cast("array<bigint>"))
                       .otherwise(F.transform(F.slice(words, F.lit(1), F.size(words) - 2),
                                              lambda w, i: F.xxhash64(w, F.get(words, i + 1),
                                                                      F.get(words, i + 2)))))
    windows = F.col("_windows")
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    ordered = F.col("_sorted")
    df = df.withColumn("_starts", F.sort_array(F.transform(
        F.filter(ordered, lambda e, i: F.coalesce(e["h"] == F.get(ordered, i - 1)["h"], F.lit(False))
                 | F.coalesce(e["h"] == F.get(ordered, i + 1)["h"], F.lit(False))),
        lambda e: e["at"])))
    starts = F.col("_starts")
    covered = F.aggregate(
        F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("bigint"), lambda total, x: total + x)
    df = (df
          .withColumn("n_words", F.size(words).cast("long"))
          .withColumn("word_chars", _count_of(text, f"^{BLANKS}").cast("long"))
          .withColumn("n_symbols", _count_of(text, SYMBOLS).cast("long"))
          .withColumn("n_dup_lines", (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long"))
          .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
          .withColumn("clean_text", F.array_join(F.filter("_lines", lambda x: ~failing_line(x)), "\n")))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (df.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed")
                        & (F.length("clean_text") >= min_kept_share * F.length(text)))
            .drop("_words", "_lines", "_worded", "_windows", "_sorted", "_starts"))


def run_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts and the verdict for each document."""
    return line_quality(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
