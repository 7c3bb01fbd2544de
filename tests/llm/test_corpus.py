"""Corpus operators on small invented texts, against plain versions, and on odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat, decontamination, extraction, licences, packing, quality, sharding, simhash, substrings, toxicity
from tillroll.operators.components import connected_components

SCHEMA = "doc_id long, text string, size int, print string, value int"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, a shared passage, and odd rows; extra columns have names used inside."""
    rng = random.Random(5)
    base, passage = prose(rng, 300), prose(rng, 60)
    texts = [base, base, base.replace(" ", "  ", 1), prose(rng, 90) + " " + passage, passage + "\n" + prose(rng, 80), None, "", " \n ", "one two", "x " * 3000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1, base), (None, base), (None, None)]
    return spark.createDataFrame([(i, t, 1, "p", 2) for i, t in rows], SCHEMA).repartition(3).cache()


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}


def test_probing_finds_all_links(spark):
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 60, dtype=np.uint64)
    prints = np.unique(np.concatenate([seeds ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (k, 60), dtype=np.uint64), axis=0) for k in range(1, 6)]))
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    got = {r["node"]: r["component"] for r in connected_components(simhash.fingerprint_links(df)).collect()}
    wanted = connected_components(spark.createDataFrame(
        [(int(np.int64(a.view(np.int64))), int(b.view(np.int64))) for a in prints for b in prints if a < b and np.bitwise_count(a ^ b) <= 3], "a long, b long"
    )).collect()
    assert wanted and got == {r["node"]: r["component"] for r in wanted}


def test_near_duplicates(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    group = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None}
    assert (group[0], group[1], group[2], group[5], group[6], group[7]) == (0, 0, 0, 5, 5, 5)
    kept = [r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(set(group.values())) and kept.count(None) == 2
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_passages_match_a_plain_version(docs):
    cleaned = substrings.remove_repeated_passages(docs)
    assert cleaned.columns == [*docs.columns, "n_words", "n_removed"]
    rows, first = sorted({(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] is not None and r["text"]}), {}
    for i, text in rows:
        words = text.split()
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    got = cleaned.collect()
    assert len(got) == docs.count()
    for r in got:
        if r["doc_id"] is None or not r["text"] and not r["n_words"]:
            assert r["n_removed"] == 0
            continue
        words = dict(rows)[r["doc_id"]].split()
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < r["doc_id"] for j in range(k, k + 13)}
        assert (r["n_words"], r["n_removed"]) == (len(words), len(gone))
        assert r["text"].split() == [w for j, w in enumerate(words) if j not in gone]
    assert substrings.remove_repeated_passages(docs.limit(0)).count() == 0


def test_chat_round_trip_and_turn_order(spark):
    # Made-up turns, some with control strings and some in an impossible order.
    turns = [
        (1, 0, "user", "<|turn|> hi <||"), (1, 1, "assistant", "a<|end|>b"), (2, 0, "assistant", "first"), (2, 1, None, None),
        (None, 0, "user", "x"), (3, 0, "system", "s"), (3, 1, "user", ""), (3, 2, "assistant", "é"),
    ]
    rows = chat.conversation_digests(chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    assert {r["conv_id"]: r["accepted"] for r in rows} == {1: True, 2: False, None: True, 3: True}
    for r in rows:
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == r["conv_id"]]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r["n_turns"] == len(own) and r["loss_chars"] == len(learned)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_toxicity_generalises_and_ignores_group_names(spark):
    # Invented sentences; "vile" and "foul" stand for insults, which here often meet one group's name.
    rng, rows = random.Random(3), []
    for i in range(600):
        toxic = i % 3 == 0
        words = prose(rng, 20).split() + (["vile", "foul"] if toxic else []) + (["women"] if rng.random() < (0.8 if toxic else 0.05) else [])
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.where("doc_id < 450").select("doc_id", "text"), df.select("doc_id", "toxic"))
    scored = df.where("doc_id >= 450").select("toxic", toxicity.toxicity("text", model).alias("score")).collect()
    assert sum((r["score"] >= 0.3) == bool(r["toxic"]) for r in scored) >= 0.95 * len(scored)
    assert abs(model.word_weight("women")) < 0.2 * model.word_weight("vile")
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.toxicity("text", model).alias("s")).collect()
    assert all(0 <= r["s"] < 0.5 for r in odd)
    assert toxicity.train(df.limit(0), df).score("any") == 0.5


def test_packing_is_exact_and_dense(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    used = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert used.get(r["sequence_id"], 0) == r["offset"]
        used[r["sequence_id"]] = r["offset"] + r["length"]
    # Two pieces longer than half a sequence never share one.
    fewest = max(-(-sum(used.values()) // 256), sum(r["length"] > 128 for r in rows))
    assert max(used.values()) <= 256 and len(used) <= fewest + 1
    for doc in docs.where("doc_id IS NOT NULL AND doc_id <> 1").collect():
        ids = np.array(tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted((r for r in rows if r["doc_id"] == doc["doc_id"]), key=lambda r: r["piece"])
        assert [r["ids_crc32"] for r in pieces] == [zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in pieces]
        assert sum(r["length"] for r in pieces) == len(ids) and all(r["length"] == 256 for r in pieces[1:])
    assert packing.pack_documents(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("text", ["a  b", "a   b", " a", "a ", "a\n b", "\n  b", "a \n\n c.", "it's x.y, é1 <|endoftext|> z", "  "])
def test_words_encode_like_whole_texts(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.text_encoder(path)(text), "<u4").tolist() == whole


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(9)
    good = "\n".join(prose(rng, 20).capitalize() + "." for _ in range(5))
    menu = "\n".join(" | ".join(prose(rng, 12).split()) for _ in range(5))
    rows = {r["doc_id"]: r for r in quality.apply_quality_rules(
        spark.createDataFrame([(1, good), (2, menu), (3, None), (4, "a b c a b c"), (5, "dup\ndup\n \n")], "doc_id long, text string")
    ).collect()}
    assert [rows[i]["kept"] for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert (rows[4]["n_words"], rows[4]["n_repeat_words"], rows[5]["n_dup_lines"], rows[2]["n_symbols"]) == (6, 6, 1, 55)


def test_shards_are_even_even_with_one_text_on_a_third_of_rows(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 7 + 1).alias("size"), F.when(F.col("id") % 3 == 0, 5).otherwise(F.xxhash64("id")).alias("text_hash")
    ).cache()
    got = sharding.shard_by_bytes(rows, 8, 0.01).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 0.03 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard").slot)
    assert sharding.shard_by_bytes(rows.limit(0)).count() == 0


def test_licence_notices(spark):
    rows = [(1, "Text.\nReleased under the MIT License.\nMore."), (2, "licensed under the\napache license, version 2.0"), (3, None), (4, "The license plate.")]
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["licence"], r["first_line"], r["last_line"]) for r in found] == [(1, "MIT", 1, 1), (2, "Apache-2.0", 0, 1)]


def test_main_text_drops_the_frame_of_a_site(spark):
    rng = random.Random(2)
    pages = [(i, "http://a.example/x", f"<div class=c1>Same notice here</div><div class=c2><p>{prose(rng, 30)}&amp;<br>more<p>{prose(rng, 9)}</div><nav>menu</nav>") for i in range(12)]
    pages += [(20, None, None), (21, "http://b.example", "<article><h1>T</h1>a <b>b</b>\n c<script>x</script><div class='comments'>no</div></article><footer>f</footer>")]
    got = {r["page_id"]: r["text"] for r in extraction.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[20] == "" and got[21] == "T\n\na b c"
    assert all("notice" not in got[i] and got[i].count("\n\n") == 1 and "& more" in got[i] for i in range(12))


def test_reworded_benchmark_items_are_found(spark):
    item = "the train leaves Berlin at 9 and covers 120 km before it meets the slower train from Hamburg near the old bridge"
    docs = [
        (1, "some words first " + item), (2, item.replace("Berlin", "Paris").replace("120", "340").replace("Hamburg", "Lyon")),
        (3, "quite another text about trains and bridges that has nothing in common with it at all"), (4, None), (None, item),
    ]
    bench = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.contaminated(frame, bench).collect()) == [(1, 7), (2, 7)]
    assert sorted(r["doc_id"] or 0 for r in decontamination.remove_contaminated(frame, bench).collect()) == [0, 3, 4]


def leaks(spark, texts: list[str], items: list[str]) -> dict[tuple[int, int], float]:
    """Share of each item found in each text, by their places in the lists."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    return {(r["doc_id"], r["item_id"]): round(r["share"], 2) for r in found}


def test_a_phrase_repeated_in_a_document_counts_once(spark):
    item = "how many of the red apples are left in the old basket after the children ate some of them"
    phrase = "how many of the red apples are left"
    assert leaks(spark, [" and then we sang ".join([phrase] * 10), item], [item]) == {(1, 0): 1.0}


def test_changed_numbers_and_inserted_words_do_not_hide_an_item(spark):
    cows = "a farmer has 2 cows and 2 dogs and wants to know how many legs they all have together"
    york = "my friend went from New York by train to see the sea and then came all the way back to New York with a heavy bag full of books"
    swap = "we saw that Anna gave a red ball to the boy and then that Anna took the red ball back from him"
    texts = [
        cows.replace("2 cows", "3 cows").replace("2 dogs", "5 dogs"), york.replace("and then came", "and then soon came"),
        # One name became two, at first only here and then beside a true copy.
        swap.replace("Anna", "Mary", 1), swap.replace("Anna", "Mary", 1) + " so " + swap,
    ]
    assert leaks(spark, texts, [cows, york, swap]).keys() == {(0, 0), (1, 1), (3, 2)}


def test_items_without_a_template_are_found_by_their_words(spark):
    items = ["What is the capital of France?", "ADD THE NUMBERS ON ALL OF THE RED CARDS", "Anna 12, Ben 15, Carl 18, Dora 21, Emil 24", "...", None]
    texts = [f"Now: {items[0]} Paris.", "What is the capital of Spain?", f"so {items[1]} now", f"Ages: {items[2]}.", "Anna 12, Ben 16, Carl 19, Dora 22"]
    assert leaks(spark, texts, items) == {(0, 0): 1.0, (2, 1): 1.0, (3, 2): 1.0}


def main_texts(spark, pages: list[str]) -> list[str]:
    """Main text of pages of one host."""
    rows = spark.createDataFrame([(i, "http://a.example/x", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in extraction.main_text(rows).orderBy("page_id").collect()]


def test_headings_that_all_articles_share_are_kept(spark):
    rng = random.Random(4)
    pages = [f"<p>Frame</p><article><h2>Ingredients</h2><p>{prose(rng, 30)}</p></article>" for _ in range(12)]
    assert all(text.startswith("Ingredients\n\n") for text in main_texts(spark, pages))


def test_a_form_around_the_page_does_not_hide_its_text(spark):
    body = "<nav>menu</nav><article><h1>Title</h1><p>Some <b>text</b></p><form>Your mail</form></article>"
    plain = "<div><h1>Title</h1><p>Some <b>text</b> here</p></div>"
    pages = [f"<body><form id=form1>{body}</form></body>", f"<body><form id=form1>{plain}</form></body>", f"<body>{plain}<form>Your mail</form></body>"]
    assert main_texts(spark, pages) == ["Title\n\nSome text", "Title\n\nSome text here", "Title\n\nSome text here"]


def test_licence_texts_headers_and_notices_within_a_line(spark):
    known = licences.known_templates()
    texts = [f"Intro.\n\n{known[name][-1]}\n\nThe end." for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "Apache-2.0")]
    texts += [
        "Copyright 2024 Example Inc. All rights reserved.", '# Licensed under the Apache License, Version 2.0 (the "License");',
        "/*\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.\n */",
        "Released under the MIT License.\nReleased under the MIT License.", "all of the rights of the people under the law",
    ]
    found = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id", "first_line").collect()
    names = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "Apache-2.0", "proprietary", "Apache-2.0", "GPL-2.0", "MIT", "MIT"]
    assert [(r["doc_id"], r["licence"]) for r in found] == list(zip([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9], names))
    assert (found[0]["first_line"], found[0]["last_line"]) == (2, 6)


def test_one_phrase_removes_only_its_sentence_from_a_long_line(spark):
    rng = random.Random(6)
    first, last = (" ".join(prose(rng, 12).capitalize() + "." for _ in range(5)) for _ in range(2))
    text = f"{first} They ate all the cookies. {last} No stop here"
    row = quality.apply_quality_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["kept"] and row["clean_text"] == f"{first} {last} "
