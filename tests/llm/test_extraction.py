"""The style tree on whole tables, and what pages declare about their text."""

from __future__ import annotations

import random
import re

import pytest

from support import data_dir
from tillroll.llm import extraction
from tillroll.llm.queries import read

WORDS = "river stone market winter letter garden window bridge morning silver".split()


def sentences(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def texts(spark, pages: list[str], **options) -> list[str]:
    rows = spark.createDataFrame([(i, "http://a.example/x", html, "p") for i, html in enumerate(pages)], "page_id long, url string, html string, text string")
    return [r["text"] for r in extraction.main_text(rows, **options).orderBy("page_id").collect()]


def test_the_tree_alone_removes_menus_and_adverts(spark):
    pages = read(spark, data_dir("sf0.01"), "pages")
    trusted, alone = (extraction.main_text(pages, trust_names=t).withColumnRenamed("text", n) for t, n in ((True, "trusted"), (False, "alone")))
    host = extraction.host_of(pages["url"]).alias("host")
    large = pages.groupBy(host).count().where("count >= 5")
    both = trusted.join(alone.drop("url"), "page_id").join(pages.select("page_id", host), "page_id").join(large, "host").collect()
    assert len(both) > 100 and all(r["trusted"] == r["alone"] for r in both)


@pytest.mark.parametrize("tag", ["body", "main", "article", "div"])
@pytest.mark.parametrize("name", ["sidebar", "search", "widget", "modal", "notice"])
def test_names_around_the_page_do_not_hide_its_text(tag, name):
    inner = "<nav>Menu</nav><article><h1>Title</h1><p>Some text of this page</p><div class='comments'>Mine</div></article>"
    page = f"<{tag} class='{name}'>{inner}</{tag}>"
    assert extraction.main_blocks(page, set(), True) == ["Title", "Some text of this page"]


def test_long_comments_do_not_count_as_the_page(spark):
    rng = random.Random(1)
    page = f"<article><p>Short news</p></article><section id=comments><article>{sentences(rng, 400)}</article></section>"
    assert texts(spark, [page]) == ["Short news"]


def test_repeated_pages_and_empty_tables(spark):
    rng = random.Random(2)
    page = f"<div><h1>Head</h1><p>{sentences(rng, 50)}</p></div>"
    assert set(texts(spark, [page] * 4)) == {"Head\n\n" + re.search("<p>(.*)</p>", page)[1]}
    assert extraction.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_short_headings_and_lists_of_the_main_branch_stay(spark):
    rng = random.Random(3)
    pages = [
        f"<ul><li>{rng.choice(WORDS)} {i}</li></ul><h1>{sentences(rng, 3)}</h1><div><p>{sentences(rng, 300)}</p><ol><li>item {i}</li></ol></div><div class=x>{i} sold</div>"
        for i in range(9)
    ]
    got = texts(spark, pages)
    assert all(text.count("\n\n") == 2 and text.endswith(f"item {i}") for i, text in enumerate(got))
