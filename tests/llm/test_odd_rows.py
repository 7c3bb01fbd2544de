"""Repeated ids, clashing columns and short items, and whole tables against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from support import data_dir
from tillroll.llm import chat, decontamination, quality, queries, sharding, simhash, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def test_different_texts_under_one_id_are_kept_apart(spark):
    rng = random.Random(1)
    a, b, c = (prose(rng, 40) for _ in range(3))
    docs = spark.createDataFrame([(1, a, 9), (1, b, 9), (1, b, 9), (2, a, 9), (3, c, 9), (3, a + " " + c, 9)], "doc_id long, text string, n_words int")
    kept = [(r["doc_id"], r["text"]) for r in simhash.keep_one_per_group(docs.where("doc_id < 3")).collect()]
    assert sorted(kept) == sorted([(1, a), (1, b)])
    # Nothing in these repeats a smaller id but the last row's first half.
    cleaned = substrings.remove_repeated_passages(docs.where("doc_id = 1 OR length(text) > 300"))
    assert cleaned.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert {(r["doc_id"], r["n_words"], r["n_removed"]) for r in cleaned.collect()} == {(1, 40, 0), (3, 80, 40)}
    assert {r["n_words"] for r in substrings.remove_repeated_passages(docs, counts=False).collect()} == {9}


def test_large_conversation_ids_beside_a_missing_one(spark):
    # Made-up turns.
    turns = [(2**53, 0, "user", "a"), (2**53 + 1, 0, "user", "b"), (None, 0, "user", "c")]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, segment string").coalesce(1)
    rows = chat.conversation_digests(chat.format_conversations(frame)).collect()
    assert {(r["conv_id"], r["n_turns"]) for r in rows} == {(2**53, 1), (2**53 + 1, 1), (None, 1)}
    assert chat.conversation_digests(chat.format_conversations(frame.limit(0))).count() == 0


def test_own_shard_column_is_replaced(spark):
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.lit(1).alias("size"), F.xxhash64("id").alias("text_hash"), F.lit("mine").alias("shard"))
    got = sharding.shard_by_bytes(rows.cache(), 4)
    assert got.columns == ["doc_id", "size", "text_hash", "shard", "slot"] and got.select("shard").distinct().count() == 4


def test_short_items_count_only_as_whole_sentences(spark):
    texts = ["They went to Paris by train.", "Where? Paris! Yes", "Paris", None, "a line\nparis\nmore", "What is it? It is hot. So"]
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate(texts)], "doc_id long, text string, windows string")
    items = spark.createDataFrame([(1, "Paris"), (2, "What is it? It is hot."), (3, None), (4, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (4, 1), (5, 2)}
    for left, right in ((docs.limit(0), items), (docs, items.limit(0))):
        assert decontamination.contaminated(left, right).count() == 0


def test_line_length_changes_no_rule(spark):
    rng = random.Random(4)
    kept = []
    for n in range(28, 38):
        line = prose(rng, n).capitalize() + ". We use cookies here."
        kept.append(quality.apply_quality_rules(spark.createDataFrame([(1, line)], "doc_id long, text string")).first()["clean_text"])
    assert all(text and text.endswith(". ") and "cookies" not in text for text in kept)


def test_quality_counts_of_a_whole_table(spark):
    folder = data_dir("sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in queries.read(spark, folder, "documents").collect()}
    rows = queries.quality_verdicts(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r["base_failed"] and r["kept"])


def test_fingerprints_of_a_whole_table(spark):
    folder = data_dir("sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in queries.read(spark, folder, "documents").collect()}
    for r in queries.near_duplicate_groups(spark, folder).collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]]))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert int(r["fingerprint"], 16) == wanted


def test_pipeline_packs_what_its_stages_keep(spark):
    """Each stage keeps the columns of documents, and the last places every token of what is left."""
    folder = data_dir("sf0.001")
    docs = queries.read(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}
