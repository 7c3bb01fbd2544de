"""Line-first quality rules: clean lines first, then reject documents that lose too much text.

Each line is judged by itself: does it end like a sentence, is it a menu, is it
boilerplate, is it made of symbols or shouting?  Of a line that fails, the failing
sentences are removed, and a document of which too little is left is rejected.  Everything is built from
DataFrame functions and runs inside the JVM, one document at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

# A sentence's end, perhaps followed by closing quotes or brackets.
ENDS_SENTENCE = r"""[.!?…。！？:;]["'”’»)\]]*\s*$"""
# The place between two sentences.
SENTENCE_BREAK = r"""(?<=[.!?…]["'”’»)\]]{0,3}\s{1,3})(?=\S)|(?<=[。！？]["'”’»)\]]{0,3})(?!["'”’»)\]\s。！？])"""
# Three or more short items between separators.
MENU = r"(?:[|»›•·>]\s*[^|»›•·>]{1,40}){2}"
BOILERPLATE = (
    r"(?i)\b(?:click here|read more|sign (?:in|up)|log ?in|subscribe to|privacy policy|terms of (?:use|service)|"
    r"cookies?|javascript|lorem ipsum|all rights reserved|share (?:this|on)|skip to content)\b"
)
SHOUTING = r"(?:!{2,}.*){2}"
# Largest share of symbols among a line's characters.
MAX_SYMBOL_SHARE = 0.1
# Least share of a document's characters that must be left after cleaning.
MIN_KEPT_SHARE = 0.5


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Words between ASCII white space; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def count_repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in ``words``."""

    def in_repeats(ws: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(1), F.size(ws) - 2),
            lambda i: F.struct(F.xxhash64(F.get(ws, i - 1), F.get(ws, i), F.get(ws, i + 1)).alias("h"), i.alias("i")),
        )

        # Equal windows are neighbours once sorted.
        starts = let(F.sort_array(windows), lambda o: F.transform(
            F.filter(o, lambda w, k: (w["h"] == F.get(o, k - 1)["h"]) | (w["h"] == F.get(o, k + 1)["h"])), lambda w: w["i"]
        ))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    return let(words, lambda ws: F.when(F.size(ws) < 4, 0).otherwise(in_repeats(ws)))


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose: the punctuation, menu, boilerplate, symbol and shouting rules."""
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    return (
        line.rlike(ENDS_SENTENCE)
        & (symbols <= MAX_SYMBOL_SHARE * F.length(line))
        & ~line.rlike(MENU) & ~line.rlike(BOILERPLATE) & ~line.rlike(SHOUTING)
    )


def clean_lines(text: Column) -> Column:
    """The text without the sentences that fail in lines that fail; empty lines stay."""

    def clean(line: Column) -> Column:
        sentences = F.filter(F.split(line, SENTENCE_BREAK), line_passes)
        return F.when(~line.rlike(NOT_SPACE) | line_passes(line), line).otherwise(
            let(sentences, lambda kept: F.when(F.size(kept) > 0, F.array_join(kept, "")))
        )

    # Lines of which nothing is left are NULL, which joining leaves out.
    return F.array_join(F.transform(F.split(text, "\n"), clean), "\n")


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts and a verdict for every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, kept_share and clean_text.  ``base_failed`` marks texts of fewer
    than 50 words or with more than half of them in repeated three-word windows;
    the others are kept if at least half of their characters survive line
    cleaning.  A NULL text has no words and is not kept.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    counted = docs.select(
        "doc_id",
        F.col("text").alias("_text"),
        F.length(F.regexp_replace(text, SPACE + "+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        let(words_of(F.col("text")), lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"), count_repeated_words(ws).cast("long").alias("n_repeat_words")
        )).alias("_words"),
        clean_lines(F.col("text")).alias("clean_text"),
    ).select("*", "_words.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.length(F.regexp_replace(F.coalesce("clean_text", F.lit("")), SPACE + "+", "")) / F.greatest("word_chars", F.lit(1))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (left >= MIN_KEPT_SHARE)).alias("kept"), left.alias("kept_share"), "clean_text",
    )
