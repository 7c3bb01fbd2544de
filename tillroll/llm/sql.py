"""DuckDB SQL that states what corpus queries return, over the input tables as views; the tests compare both."""

BEST_DOCUMENTS_SQL = r"""
WITH docs AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents
), items AS (
  SELECT DISTINCT item_id, text, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM benchmark
), totals AS (SELECT count(*) AS n_docs, sum(len(terms))::BIGINT AS n_terms FROM docs WHERE len(terms) > 0
), entries AS (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM docs
), counted AS (SELECT doc_id, n, term, count(*) AS tf FROM entries GROUP BY ALL
), weights AS (
  SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counted, totals GROUP BY term, n_docs
), asked AS (SELECT item_id, text, unnest(terms) AS term FROM items
), scored AS (
  SELECT item_id, text, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * n_docs) // n_terms))))::BIGINT AS score
  FROM asked JOIN weights USING (term) JOIN counted USING (term), totals WHERE doc_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT item_id, row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id) AS rank, doc_id, score FROM scored WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 20
"""

ARCHIVED_PAGES_SQL = """
WITH sized AS (SELECT page_id, coalesce(html, '') AS html, strlen(coalesce(html, '')) AS payload_bytes FROM pages),
newest AS (SELECT html, max(page_id) AS newest FROM sized WHERE payload_bytes >= 1000 GROUP BY html)
SELECT page_id, payload_bytes, sha1(html) AS payload_digest, CASE WHEN page_id < newest THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id < newest THEN newest END AS refers_to, true AS whole
FROM sized LEFT JOIN newest USING (html)
"""

FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
counted AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS first_id FROM texts),
judged AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, {
    'A': len(words) < 50, 'B': 100 * len(list_distinct(words)) < 65 * len(words),
    'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text), 'D': regexp_matches(text, '[#$%&*|]'), 'E': doc_id > first_id
  } AS fails FROM counted LEFT JOIN labels USING (doc_id)
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
  SELECT a.l || b.l || c.l || d.l || e.l AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), failed AS (
  SELECT part, good, toxic, concat(CASE WHEN fails.A THEN 'A' END, CASE WHEN fails.B THEN 'B' END, CASE WHEN fails.C THEN 'C' END,
    CASE WHEN fails.D THEN 'D' END, CASE WHEN fails.E THEN 'E' END) AS failed, count(*) AS n FROM judged GROUP BY ALL
), steps AS (
  SELECT *, filter_order[step] AS own, translate(failed, filter_order[:step - 1], '') = failed AS reached, contains(failed, filter_order[step]) AS fails
  FROM failed, orders, range(1, 6) AS s(step)
), report AS (
  SELECT part, filter_order, step::INT AS step, own, coalesce(sum(n) FILTER (reached AND NOT fails), 0)::BIGINT AS kept,
    coalesce(sum(n) FILTER (reached AND fails), 0)::BIGINT AS removed, coalesce(sum(n) FILTER (NOT reached AND fails), 0)::BIGINT AS redundant,
    coalesce(sum(n) FILTER (failed = own), 0)::BIGINT AS unique_fails, coalesce(sum(n) FILTER (reached AND fails AND good), 0)::BIGINT AS good_lost,
    coalesce(sum(n) FILTER (reached AND fails AND toxic), 0)::BIGINT AS toxic_lost
  FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own)::BIGINT AS shapley FROM report
"""
