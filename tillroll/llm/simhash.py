"""Near-duplicate groups by SimHash fingerprints and a generalised pigeonhole search.

A text's fingerprint has 64 bits, each decided by a majority over the hashes
of its word shingles.  To find all pairs of fingerprints that differ in at
most ``max_distance`` bits, the bits are dealt into a few parts, correlated
bits together.  If a fingerprint gives part *i* a budget of ``b_i`` and the
budgets add up to ``max_distance + 1``, then any fingerprint within
``max_distance`` bits differs from it by fewer than ``b_i`` bits in some part.
Each fingerprint gets the budgets with the fewest expected candidates, looks up
all values that near in each part, and candidates are verified on all bits.

Copies share a fingerprint and are looked up once.  A part value that very many
fingerprints share is compared in blocks, and a block returns the edges of a
spanning forest, never all pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components

BITS = 64
SEED = 42  # of the shingle hash
# Shingles unpacked into single bits at once, to bound the memory of a long text.
CHUNK = 1 << 16
# Fingerprints of one part value that are compared by one task at a time.
BLOCK = 8192
# What looking up one value costs, in candidates verified.
LOOKUP_COST = 1.0

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as an unsigned integer; 0 if it has no word.

    A-Z is lower-cased; words are separated by ASCII white space.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = sum(_bits(hashes[i : i + CHUNK]).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), CHUNK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each unsigned value, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprint(text, shingle: int = 3):
    """Column of SimHash fingerprints (signed bigint) of a text column."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return compute(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, per pair of bits, how many have both set."""

    def count(batches):
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _bits(batch["print"].to_numpy(np.int64).view(np.uint64)).astype(np.float32)
            both, n = both + bits.T @ bits, n + len(bits)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n).astype(np.int64)})

    rows = prints.select("print").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for row in rows:
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of near equal width, each grown from the most correlated bits left."""
    share = both / max(n, 1)
    mean = np.diag(share)
    spread = np.sqrt(np.clip(mean * (1 - mean), 1e-9, None))
    tie = np.abs((share - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(tie, 0)
    left, dealt = list(range(BITS)), []
    for k in range(parts, 0, -1):
        part = [max(left, key=lambda i: (tie[i, left].max(), -i))]
        left.remove(part[0])
        while len(part) < (len(left) + len(part)) / k:
            part.append(max(left, key=lambda i: (tie[i, part].sum(), -i)))
            left.remove(part[-1])
        dealt.append(sorted(part))
    return dealt


def probe_budgets(prints: np.ndarray, parts: list[list[int]], n: int, ones: np.ndarray, budget: int) -> np.ndarray:
    """Each fingerprint's budget per part, by dynamic programming over the parts.

    The candidates within *t* bits in a part are estimated from the share of
    fingerprints that have each bit set.
    """
    bits, rows = _bits(prints), len(prints)
    best = np.full((rows, budget + 1), np.inf)
    best[:, 0] = 0
    choices = []
    for part in parts:
        at = np.zeros((rows, budget))  # chance to differ in exactly t bits of the part
        at[:, 0] = 1
        for bit in part:
            same = np.where(bits[:, bit] == 1, ones[bit], 1 - ones[bit])[:, None]
            at = at * same + np.pad(at, ((0, 0), (1, 0)))[:, :-1] * (1 - same)
        lookups = np.cumsum([comb(len(part), t) for t in range(budget)])
        cost = np.hstack([np.zeros((rows, 1)), n * np.cumsum(at, axis=1) + LOOKUP_COST * lookups])
        total = np.stack([
            np.stack([best[:, s - b] + cost[:, b] if b <= s else np.full(rows, np.inf) for b in range(budget + 1)])
            for s in range(budget + 1)
        ])
        choices.append(total.argmin(axis=1))
        best = total.min(axis=1).T
    found, spent = np.zeros((rows, len(parts)), np.int64), np.full(rows, budget)
    for i in range(len(parts) - 1, -1, -1):
        found[:, i] = choices[i][spent, np.arange(rows)]
        spent = spent - found[:, i]
    return found


def _entries(prints: DataFrame, parts: list[list[int]], n: int, ones: np.ndarray, max_distance: int) -> DataFrame:
    """(part, value, own, print): under its own value of each part, and under each value it looks up."""
    masks = [np.uint64(sum(1 << b for b in part)) for part in parts]
    flips = [
        [np.array([sum(1 << b for b in c) for c in combinations(part, t)], np.uint64) for t in range(max_distance + 1)]
        for part in parts
    ]

    def deal(batches):
        for batch in batches:
            values = batch["print"].to_numpy(np.int64).view(np.uint64)
            budgets = probe_budgets(values, parts, n, ones, max_distance + 1)
            for i, mask in enumerate(masks):
                for t in range(max_distance + 1):
                    who = values if t == 0 else values[budgets[:, i] > t]
                    keys = ((who & mask)[:, None] ^ flips[i][t][None, :]).ravel()
                    yield pd.DataFrame({
                        "part": np.full(len(keys), i, np.int32), "value": keys.view(np.int64), "own": t == 0,
                        "print": np.repeat(who, len(flips[i][t])).view(np.int64),
                    })

    return prints.select("print").mapInPandas(deal, "part int, value long, own boolean, print long")


def spanning_edges(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Edges that connect what is linked within ``max_distance`` bits, one fewer than nodes in each group."""
    left, edges = np.unique(prints), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count(left ^ node) <= max_distance
            if near.any():
                found = left[near]
                edges += [(node, other) for other in found]
                queue += list(found)
                left = left[~near]
    return edges


def fingerprint_links(prints: DataFrame, max_distance: int = 3, parts: int = 3) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``max_distance`` bits of each other.

    ``prints`` has distinct values in a column ``print``.  Three parts suit up
    to about a billion fingerprints; two parts cost more lookups and fewer
    candidates beyond that.
    """
    n, both = bit_statistics(prints)
    dealt = correlated_parts(n, both, parts)
    entries = _entries(prints, dealt, n, np.diag(both) / max(n, 1), max_distance)
    # At most one key in BLOCK entries can be crowded, so this list is short.
    crowded = entries.groupBy("part", "value").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK)
    blocks = F.ceil(F.coalesce(F.col("size"), F.lit(1)) / BLOCK)
    mine = F.pmod(F.xxhash64("print"), blocks)
    compared = entries.join(crowded, ["part", "value"], "left").select(
        "part", "value", "own", "print",
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j")))).alias("blocks"),
    )
    groups = compared.groupBy("part", "value", "blocks").agg(F.collect_list("print").alias("prints"), F.bool_or("own").alias("held"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def link(groups: pd.Series) -> pd.Series:
        found = []
        for group in groups:
            if len(group) == 2:
                a, b = int(group[0]), int(group[1])
                found.append([(a, b)] if a != b and ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count() <= max_distance else [])
            else:
                edges = np.array(spanning_edges(np.asarray(group, np.int64).view(np.uint64), max_distance), np.uint64).view(np.int64)
                found.append([(int(a), int(b)) for a, b in edges.reshape(-1, 2)])
        return pd.Series([[{"a": a, "b": b} for a, b in edges] for edges in found])

    return groups.where(F.col("held") & (F.size("prints") > 1)).select(F.explode(link("prints")).alias("edge")).select("edge.a", "edge.b")


def _grouped(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """(doc_id, text_hash, print, first) per row; ``first`` is the smallest (doc_id, text_hash) of its group.

    The smallest rows are found per fingerprint before groups meet, so a group with very many copies is no hot spot.
    """
    row = F.struct("doc_id", "text_hash")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle).alias("print")).checkpoint()
    distinct = rows.groupBy("print").agg(F.min(F.when(F.col("doc_id").isNotNull(), row)).alias("first")).checkpoint()
    nodes = connected_components(fingerprint_links(distinct, max_distance))
    named = distinct.join(nodes, distinct["print"] == nodes["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(named.drop("first").join(least, "component").drop("component"), "print")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; component_id is the smallest doc_id that links lead to.  A NULL or
    empty text has fingerprint zero and is linked like any other.  Repeated rows
    stay; a NULL doc_id names no component.  Other columns are ignored.
    """
    return _grouped(docs, shingle, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest doc_id of each group stays, once.

    Different texts under one doc_id are judged apart.  Rows without a doc_id
    stay as they are.
    """
    groups = _grouped(docs, shingle, max_distance).where("doc_id IS NOT NULL")
    extra = groups.where(F.struct("doc_id", "text_hash") != F.col("first")).select("doc_id", F.col("text_hash").alias("_text")).distinct()
    named = docs.where("doc_id IS NOT NULL").withColumn("_text", F.xxhash64("text"))
    once = Window.partitionBy("doc_id", "_text").orderBy("_text")
    kept = named.join(extra, ["doc_id", "_text"], "left_anti").withColumn("_copy", F.row_number().over(once)).where("_copy = 1")
    return kept.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
