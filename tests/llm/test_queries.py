"""Corpus queries over whole tables against DuckDB SQL."""

from __future__ import annotations

import duckdb
import pytest

from support import assert_same_rows, data_dir
from tillroll.llm import queries, sql


def tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("query,reference", [
    (queries.best_documents, sql.BEST_DOCUMENTS_SQL), (queries.archived_pages, sql.ARCHIVED_PAGES_SQL),
    (queries.filter_interactions, sql.FILTER_INTERACTIONS_SQL),
])
def test_queries_match_their_sql(spark, query, reference):
    folder = data_dir("sf0.01")
    assert_same_rows(query(spark, folder), tables(folder), reference)


def test_queries_run_on_odd_tables(spark):
    folder = data_dir("odd")
    con = tables(folder)
    pages, parts = con.execute("SELECT (SELECT count(*) FROM pages), (SELECT count(DISTINCT coalesce(source, '')) FROM documents)").fetchone()
    archived = queries.archived_pages(spark, folder).collect()
    assert len(archived) == pages and all(r["whole"] for r in archived)
    assert queries.filter_interactions(spark, folder).count() == 600 * parts
    assert_same_rows(queries.best_documents(spark, folder), con, sql.BEST_DOCUMENTS_SQL)
