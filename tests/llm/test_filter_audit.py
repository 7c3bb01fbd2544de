"""Filter audits against applying the filters one by one."""

from __future__ import annotations

import random
from itertools import permutations

from tillroll.llm import filter_audit


def ids(spark, values):
    return spark.createDataFrame([(v, 1) for v in values], "doc_id long, part int")


def test_all_orders_match_applying_the_filters(spark):
    rng = random.Random(2)
    docs = [(i, rng.choice(["web", "books", None]), "x") for i in range(400)] + [(7, "web", "x"), (None, "web", "x"), (None, "clean", "x")]
    fails = {letter: {i for i in range(400) if rng.random() < 0.2 or (letter == "C" and i % 5 == 0)} for letter in "ABC"}
    fails["D"] = set()
    good = {i for i in range(400) if rng.random() < 0.5}
    got = filter_audit.audit_orders(
        spark.createDataFrame(docs, "doc_id long, part string, failed string"),
        {k: ids(spark, [*v, None]) for k, v in fails.items()}, {"good_lost": ids(spark, [*good, *good, None])},
    ).collect()
    wanted, removed_by = {}, {}
    parts = {part or "" for _, part, _ in docs}
    for part in parts:
        for order in permutations("ABCD"):
            left, gone = [i for i, p, _ in docs if (p or "") == part], []
            for step, letter in enumerate(order, 1):
                removed = [i for i in left if i in fails[letter]]
                alone = [i for i in left + gone if i in fails[letter] and not any(i in fails[o] for o in "ABCD" if o != letter)]
                again = [i for i in gone if i in fails[letter]]
                left = [i for i in left if i not in fails[letter]]
                gone += removed
                wanted[part, "".join(order), step] = (len(left), len(removed), len(again), len(alone), sum(i in good for i in removed))
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(removed)
    assert len(got) == len(wanted) == len(parts) * 24 * 4
    for r in got:
        key = (r["part"], r["filter_order"], r["step"])
        assert (r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["good_lost"]) == wanted[key]
        assert r["shapley"] == removed_by[r["part"], r["filter_order"][r["step"] - 1]]


def test_later_copies(spark):
    rows = [(3, "a"), (1, "a"), (2, "a"), (None, "a"), (4, "b"), (4, "b"), (4, "a"), (5, None), (6, None)]
    found = filter_audit.later_copies(spark.createDataFrame(rows, "doc_id long, digest string")).collect()
    assert sorted(r["doc_id"] for r in found) == [2, 3, 4]


def test_empty_table(spark):
    none = ids(spark, [])
    assert filter_audit.audit_orders(spark.createDataFrame([], "doc_id long, part string"), {"A": none, "B": none}, {}).count() == 0


def test_text_measures(spark):
    frame = spark.createDataFrame([(t,) for t in ("Ab ab\u00a0é\tAb AB", "", None, " \n")], "text string")
    assert [tuple(r[0]) for r in frame.select(filter_audit.text_measures("text")).collect()] == [(4, 3, 4, 13), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 2)]
