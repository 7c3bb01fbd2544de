"""Remove passages that an earlier document already has.

Every window of a fixed number of words gets a rolling polynomial (Rabin-Karp)
hash.  Spark deals the hashes over buckets, each bucket finds the smallest
document that holds a hash, and every later document's window is marked.  Marked
windows merge into maximal intervals, which are cut from the text.

Documents are many and windows more, so hashes travel packed: one row holds a
task's hashes for one bucket, with one bit a window on the way back.  Windows
repeated among the documents of one batch are settled there and don't travel, so
a passage that a third of all documents share stays spread out.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
BASE = np.uint64(0x9E3779B97F4A7C15)
# Characters of text whose window hashes make up one bucket, about 30 MB of them.
BUCKET_CHARS = 1 << 24
# Buckets at least, so that a small corpus is spread over tasks too.
MIN_BUCKETS = 64
# Characters of text that one task compares with each other before anything travels.
SLICE_CHARS = 1 << 23

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def window_hashes(text: str, window: int) -> np.ndarray:
    """The hash of each window of ``window`` words, in order."""
    words = text.encode("utf-8", "surrogatepass").split()
    if len(words) < window:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - window + 1
    hashes = np.zeros(n, np.uint64)
    for i in range(window):
        hashes = hashes * BASE + values[i : i + n]
    # The low bits of a product depend on low bits alone; mix before dealing by them.
    return (hashes ^ (hashes >> np.uint64(31))) * BASE ^ (hashes >> np.uint64(17))


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)


def _later(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks the windows whose hash also has a smaller owner."""
    order = np.lexsort((owner, hashes))
    starts = _runs(hashes[order])
    least = np.repeat(owner[order][starts], np.diff(np.r_[starts, len(order)]))
    late = np.empty(len(order), bool)
    late[order] = owner[order] > least
    return late


def _slices(batch: pd.DataFrame):
    """The batch in slices of a bounded number of characters, or single texts."""
    part = (batch["text"].str.len().cumsum() // SLICE_CHARS).to_numpy()
    for start, end in zip(_runs(part), np.r_[_runs(part)[1:], len(part)]):
        yield batch.iloc[start:end]


def _deal(window: int, buckets: int):
    """Per slice of documents: its hashes by bucket, and the windows settled within it (bucket -1)."""

    def deal(batches):
        for batch in (part for whole in batches for part in _slices(whole)):
            ids, texts = batch["doc_id"].to_numpy(np.int64), batch["text_hash"].to_numpy(np.int64)
            each = [window_hashes(t, window) for t in batch["text"]]
            ends = np.cumsum([len(h) for h in each])
            if not ends[-1]:
                continue
            hashes, doc = np.concatenate(each), np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))
            late = _later(hashes, ids[doc])
            rows = [
                (int(d) % buckets, -1, b"", b"", ids[d : d + 1], texts[d : d + 1], [0], np.packbits(late[ends[d] - len(each[d]) : ends[d]]).tobytes())
                for d in np.unique(doc[late])
            ]
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            for part in np.split(order, _runs(bucket[order])[1:]):
                starts, k = _runs(doc[part]), int(bucket[part[0]])
                docs, sent = doc[part][starts], ~late[part]
                counts = np.diff(starts, append=len(part))
                rows.append((k, k, hashes[part[sent]].tobytes(), np.packbits(sent).tobytes(), ids[docs], texts[docs], counts, b""))
            yield pd.DataFrame(rows, columns=["to", "bucket", "hashes", "sent", "ids", "texts", "counts", "marks"])

    return deal


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """All rows of one bucket: mark the windows that a smaller document has too."""
    early, rest = rows[rows["bucket"] < 0], rows[rows["bucket"] >= 0]
    found = [(r.ids[0], r.texts[0], -1, r.marks) for r in early.itertuples()]
    if len(rest):
        ids, texts, counts = (np.concatenate(rest[c].to_list()).astype(np.int64) for c in ("ids", "texts", "counts"))
        sent = np.concatenate([
            np.unpackbits(np.frombuffer(r.sent, np.uint8), count=int(sum(r.counts))) for r in rest.itertuples()
        ]).astype(bool)
        late = np.zeros(len(sent), bool)
        late[sent] = _later(np.frombuffer(b"".join(rest["hashes"]), np.uint64), np.repeat(ids, counts)[sent])
        ends = np.cumsum(counts)
        for i in np.flatnonzero(np.add.reduceat(late, ends - counts, dtype=np.int64)):
            found.append((ids[i], texts[i], int(rest["bucket"].iloc[0]), np.packbits(late[ends[i] - counts[i] : ends[i]]).tobytes()))
    return pd.DataFrame(found, columns=["doc_id", "text_hash", "bucket", "marks"])


def marked_windows(text: str, marks: list[tuple[int, bytes]], window: int, buckets: int) -> np.ndarray:
    """One boolean a window of ``text``, from its (bucket, bits)."""
    hashes = window_hashes(text, window)
    late, bucket = np.zeros(len(hashes), bool), hashes % np.uint64(buckets)
    for k, bits in marks:
        at = np.flatnonzero(bucket == k) if k >= 0 else np.arange(len(late))
        late[at] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(at)).astype(bool)
    return late


def removal_intervals(late: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Maximal intervals of words (from, to) that marked windows cover."""
    starts = np.flatnonzero(late)
    if not len(starts):
        return []
    first = np.flatnonzero(np.r_[True, np.diff(starts) > window])
    last = np.r_[first[1:] - 1, len(starts) - 1]
    return [(int(starts[a]), int(starts[b]) + window) for a, b in zip(first, last)]


def cut_words(text: str, intervals: list[tuple[int, int]]) -> str:
    """The text without the words in ``intervals``, nor the white space that follows them."""
    if not intervals:
        return text
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for a, b in intervals:
        kept.append(text[at : starts[a]])
        at = starts[b]
    return "".join([*kept, text[at:]])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, counts: bool = True) -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated passages cut and, with ``counts``, columns n_words and n_removed.

    A word goes if it lies in a window of ``window`` words whose sequence also
    starts in a document with a smaller doc_id; windows are judged on the input.
    Words lie between ASCII white space.  A NULL text stays NULL with 0 words.
    Rows without a doc_id stay whole and clear nothing.  Rows that repeat a
    doc_id are told apart by a hash of their text.  Own columns named as the counts are replaced by them.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    text_hash = F.hash("text")
    buckets = max(MIN_BUCKETS, math.ceil(chars / BUCKET_CHARS))
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", text_hash.alias("text_hash"))
    hashes = texts.mapInPandas(
        _deal(window, buckets), "to int, bucket int, hashes binary, sent binary, ids array<long>, texts array<int>, counts array<int>, marks binary"
    )
    marks = hashes.groupBy("to").applyInPandas(_settle, "doc_id long, text_hash int, bucket int, marks binary")
    by_doc = marks.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text")).agg(
        F.collect_set(F.struct("bucket", "marks")).alias("_marks")
    )

    @F.pandas_udf("struct<text:string,n_words:long,n_removed:long>")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, marks):
            words, gone = len((text or "").encode("utf-8", "surrogatepass").split()), []
            if found is not None and text is not None:
                gone = removal_intervals(marked_windows(text, [(m["bucket"], m["marks"]) for m in found], window, buckets), window)
                text = cut_words(text, gone)
            rows.append((text, words, sum(b - a for a, b in gone)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    joined = docs.join(by_doc, (docs["doc_id"] == F.col("_id")) & (text_hash == F.col("_text")), "left")
    cleaned = joined.withColumn("_cut", cut("text", "_marks"))
    columns = [c for c in docs.columns if not counts or c not in ("n_words", "n_removed")]
    return cleaned.select(
        *[F.col("_cut.text").alias("text") if c == "text" else c for c in columns], *(["_cut.n_words", "_cut.n_removed"] if counts else [])
    )
