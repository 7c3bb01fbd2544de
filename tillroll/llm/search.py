"""Ranked search of whole documents for a set of texts, by a tree of term vectors.

Documents are reduced to the terms that the searched texts use.  Ordered from the
most frequent term to the rarest, these vectors share prefixes, which makes them a
tree.  Every branch knows the largest frequency of each of its terms and the
smallest length factor below it.  Together these bound the score of any document
in the branch, so a depth-first search skips branches that can't reach the best
documents found so far.

Each task searches trees of its own documents and returns its best ones for every
text; Spark ranks those.  Texts are searched in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Terms of all searched texts that one pass over the documents looks for, some 100 MB with their statistics.
BLOCK_TERMS = 1_000_000
# Vector entries of the documents in one tree, or a single document's.
TREE_ENTRIES = 500_000
# Documents below which a branch isn't split further.
LEAF = 32

# Letters, digits and everything beyond ASCII make up terms; A-Z is lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_factor(terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """How much a document's length damps its terms: 100 at mean length."""
    return 75 + (25 * terms * documents) // max(all_terms, 1)


def gain(frequency: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What a term's frequency adds to a score, per unit of its weight."""
    return (1_000_000_000 * frequency) // (1000 * frequency + 12 * factor)


def _vectors(vocabulary: dict[bytes, int]):
    """Per document: its number of terms, and number and frequency of those in the vocabulary."""

    def restrict(batches):
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = np.fromiter((i for i in map(vocabulary.get, words) if i is not None), np.int32)
                held, times = np.unique(found, return_counts=True)
                sizes.append(len(words))
                terms.append(held.tobytes())
                counts.append(times.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                ["doc_id", "size", "terms", "counts"],
            )

    return restrict


def _statistics(vectors: DataFrame, vocabulary: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of the vocabulary."""

    def count(batches):
        holding = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for terms in batch.column("terms"):
                holding[np.frombuffer(terms.as_py(), np.int32)] += 1
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(holding[found])], ["term", "n"])

    totals = vectors.where("size > 0").agg(F.count(F.lit(1)), F.sum("size")).first()
    holding = np.zeros(vocabulary, np.int64)
    for row in vectors.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        holding[row["term"]] = row["n"]
    return totals[0], totals[1] or 0, holding


class Tree:
    """Documents in the order of their term vectors, and the branches that their shared prefixes make.

    ``rows`` holds a document's position, ``terms`` its terms as ranks by frequency.
    """

    def __init__(self, ids: np.ndarray, factors: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        owner = np.repeat(np.arange(len(ids)), sizes)
        by_rank = np.lexsort((terms, owner))
        terms, counts = terms[by_rank], counts[by_rank]
        ends = np.cumsum(sizes)
        keys = terms.astype(">u4").tobytes()
        order = sorted(range(len(ids)), key=lambda i: keys[4 * (ends[i] - sizes[i]) : 4 * ends[i]])
        self.ids, self.factors, self.sizes = ids[order], factors[order], sizes[order]
        entries = np.concatenate([np.arange(ends[i] - sizes[i], ends[i]) for i in order])
        self.terms, self.counts = terms[entries], counts[entries]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.gains = gain(self.counts, np.repeat(self.factors, self.sizes))
        self._split()
        self._bound()

    def _split(self):
        """Branches as (from, to) in the order of their parents; ``children`` is empty for a leaf."""
        self.spans, self.children = [(0, len(self.ids))], []
        depths = [0]
        for at, (low, high) in enumerate(self.spans):  # grows while it is read
            depth, parts = depths[at], [low]
            while high - low > LEAF:
                ended = self.sizes[low:high] <= depth
                following = np.where(ended, -1, self.terms[np.where(ended, 0, self.starts[low:high] + depth)])
                parts = [low, *(low + 1 + np.flatnonzero(following[1:] != following[:-1]))]
                if len(parts) > 1 or ended.all():
                    break
                depth += 1
            self.children.append(range(len(self.spans), len(self.spans) + len(parts)) if len(parts) > 1 else ())
            if len(parts) > 1:
                self.spans += zip(parts, [*parts[1:], high])
                depths += [depth + 1] * len(parts)

    def _bound(self):
        """For each branch its terms and the most that each can gain there."""
        tops = [None] * len(self.spans)
        self.bounds = [None] * len(self.spans)
        for at in range(len(self.spans) - 1, -1, -1):
            low, high = self.spans[at]
            if self.children[at]:
                below = [tops[child] for child in self.children[at]]
                terms, counts = (np.concatenate([top[i] for top in below]) for i in (0, 1))
                for child in self.children[at]:
                    tops[child] = None
            else:
                entries = slice(self.starts[low], self.starts[high - 1] + self.sizes[high - 1])
                terms, counts = self.terms[entries], self.counts[entries]
            order = np.argsort(terms, kind="stable")
            terms, counts = terms[order], counts[order]
            first = np.flatnonzero(np.diff(terms, prepend=-1))
            tops[at] = terms[first], np.maximum.reduceat(counts, first)
            self.bounds[at] = tops[at][0], gain(tops[at][1], self.factors[low:high].min())

    def scores(self, low: int, high: int, weights: np.ndarray) -> np.ndarray:
        """Scores of the documents from ``low`` to ``high``."""
        entries = slice(self.starts[low], self.starts[high - 1] + self.sizes[high - 1])
        return np.add.reduceat(weights[self.terms[entries]] * self.gains[entries], self.starts[low:high] - self.starts[low])

    def search(self, weights: np.ndarray, best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
        """``best``, up to ``top`` pairs of negative score and id in order, brought up to date with this tree."""

        def bound(branch: int) -> int:
            terms, gains = self.bounds[branch]
            return int(weights[terms] @ gains)

        open_branches = [(bound(0), 0)]
        while open_branches:
            most, branch = open_branches.pop()
            least = -best[-1][0] if len(best) == top else 1
            if most < least:
                continue
            if self.children[branch]:
                open_branches += sorted((bound(child), child) for child in self.children[branch])
                continue
            low, high = self.spans[branch]
            scores = self.scores(low, high, weights)
            good = np.flatnonzero(scores >= least)
            if len(good):
                best = sorted([*best, *zip((-scores[good]).tolist(), self.ids[low:high][good].tolist())])[:top]
        return best


def _trees(batches, ranks: np.ndarray, documents: int, all_terms: int):
    """Trees over the documents of a task that have an id and a term of the vocabulary."""
    for batch in batches:
        ids, sizes = batch.column("doc_id").to_numpy(), batch.column("size").to_numpy()
        terms, counts = ([np.frombuffer(v.as_py(), np.int32) for v in batch.column(c)] for c in ("terms", "counts"))
        held = np.array([len(t) for t in terms], np.int64)
        factors = length_factor(sizes, documents, all_terms)
        part = np.cumsum(held) // TREE_ENTRIES
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for low, high in zip(starts, [*starts[1:], len(part)]):
            yield Tree(
                ids[low:high], factors[low:high], held[low:high], ranks[np.concatenate(terms[low:high])],
                np.concatenate(counts[low:high]).astype(np.int64),
            )


def _search_block(docs: DataFrame, items: list[tuple[int, list[bytes]]], top: int) -> DataFrame:
    """(number, doc_id, score) of each item's best documents, items given as number and terms."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, terms in items for t in terms}))}
    vectors = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _vectors(vocabulary), "doc_id long, size long, terms binary, counts binary"
    ).checkpoint()
    documents, all_terms, holding = _statistics(vectors, len(vocabulary))
    ranks = np.empty(len(vocabulary), np.int64)
    ranks[np.argsort(-holding, kind="stable")] = np.arange(len(vocabulary))
    weights = [term_weight(documents, int(n)) for n in holding]
    searched = []
    for number, terms in items:
        numbers, times = np.unique([vocabulary[t] for t in terms], return_counts=True)
        searched.append((number, ranks[numbers.astype(np.int64)], np.array([weights[int(i)] for i in numbers], np.int64) * times))

    def find(batches):
        best = [[] for _ in searched]
        of_terms = np.zeros(len(ranks), np.int64)
        for tree in _trees(batches, ranks, documents, all_terms):
            for i, (_, terms, values) in enumerate(searched):
                of_terms[terms] = values
                best[i] = tree.search(of_terms, best[i], top)
                of_terms[terms] = 0
        found = [(searched[i][0], doc_id, -score) for i, pairs in enumerate(best) for score, doc_id in pairs]
        yield pa.RecordBatch.from_arrays([pa.array([row[c] for row in found], pa.int64()) for c in range(3)], ["number", "doc_id", "score"])

    return vectors.where("doc_id IS NOT NULL AND length(terms) > 0").mapInArrow(find, "number long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` highest-scoring documents of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  Only scores above 0 count;
    equal ones rank by ascending doc_id.  A document scores for each term of the item, repeats
    included, the more the rarer the term is, the oftener the document has it and
    the shorter the document is.

    Equal rows of ``items`` are one item; different texts under one item_id are
    ranked apart.  An item without a known term has no rows.  Documents without a
    doc_id count in the statistics and aren't returned; repeated documents rank one by one.  Other columns are ignored.
    """
    asked = items.select("item_id", F.col("text").alias("_text")).distinct()
    asked = asked.withColumn("number", F.xxhash64("item_id", "_text")).checkpoint()
    chars = asked.agg(F.sum(F.length("_text"))).first()[0] or 0
    blocks = chars // (2 * BLOCK_TERMS) + 1  # a term and its separator take two characters at least
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod("number", F.lit(blocks)) == block).select("number", "_text").collect()
        part = _search_block(docs, [(row["number"], terms_of(row["_text"])) for row in rows], top)
        found = part if found is None else found.union(part)
    by_score = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
    return ranked.join(asked, "number").select("item_id", "rank", "doc_id", "score")
