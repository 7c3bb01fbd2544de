"""Ranked search against a plain version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tillroll.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs: list[tuple], item: str | None, top: int) -> list[tuple[int, int]]:
    """(doc_id, score) of the best documents, by the definition of the score."""
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_terms = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    scored = []
    for i, c in counted:
        m = 75 + (25 * c.total() * n_docs) // n_terms
        score = sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            for t in terms(item) if c[t]
        )
        if score > 0 and i is not None:
            scored.append((i, score))
    return sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:top]


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "LEAF", 4)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["Éa", "x9", "naïve"]
    shares = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, shares, k=rng.randint(1, 120)))) for i in range(900)]
    docs += [(1000 + i, docs[3][1]) for i in range(40)]  # ties over more than the ranks asked for
    docs += [(2000, None), (2001, ""), (2002, "!? --"), (None, docs[5][1]), (2003, "w9 " * 30000), (2004, "W1")]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)]
    items += [(12, docs[3][1].upper()), (13, None), (14, "unknown"), (15, "w7 W7 w7_w1"), (None, "w2")]
    frame = spark.createDataFrame([(*d, 1, "p") for d in docs], "doc_id long, text string, score int, terms string").repartition(5)
    asked = spark.createDataFrame([(*i, 2) for i in [*items, items[0]]], "item_id long, text string, rank int")
    got = {}
    for row in search.search(frame, asked, 10).orderBy("rank").collect():
        got.setdefault(row["item_id"], []).append((row["rank"], row["doc_id"], row["score"]))
    wanted = {i: [(k + 1, *pair) for k, pair in enumerate(plain_ranking(docs, text, 10))] for i, text in items}
    assert got == {i: rows for i, rows in wanted.items() if rows}


def test_a_large_tree_of_copies_and_prefixes_is_searched_whole(spark):
    docs = [(i, " ".join(f"t{k}" for k in range(1 + i % 60))) for i in range(3000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    asked = spark.createDataFrame([(1, "t59 t3"), (2, "t0")], "item_id long, text string")
    got = {i: [(r["doc_id"], r["score"]) for r in search.search(frame, asked).orderBy("rank").collect() if r["item_id"] == i] for i in (1, 2)}
    assert got == {1: plain_ranking(docs, "t59 t3", 20), 2: plain_ranking(docs, "t0", 20)}


def test_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a b")], "id long, text string")
    docs, items = frame.withColumnRenamed("id", "doc_id"), frame.withColumnRenamed("id", "item_id")
    for left, right in ((docs.limit(0), items), (docs, items.limit(0))):
        assert search.search(left, right).count() == 0
