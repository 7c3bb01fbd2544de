"""Pack token sequences of documents into as few fixed-length training sequences as possible.

Minimum bin slack: for one bin at a time, a subset-sum search over the lengths
still available finds the fullest combination, which is then taken away.  What
is available is fully described by the number of pieces of each length, so the
search works on at most ``capacity`` counts however many documents there are,
and takes a combination as often as the counts allow.  The plan then places the
pieces, numbered within their length, in parallel.
"""

from __future__ import annotations

import re
import string
import struct
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.numbering import number_within

CAPACITY = 2048
END_OF_TEXT = 0
# Words remembered with their ids in one Python worker, some 200 bytes each.
REMEMBERED = 1_000_000

# White space that a split at single spaces would cut in two.
_WIDE_GAP = re.compile(r"\s (?:\s|\Z)")
# Runs of these after a word are a unit of their own; an apostrophe may begin a contraction.
_MARKS = string.punctuation.replace("'", "")
_encoders: dict[str, Callable[[str], bytes]] = {}


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(256 + i) for i, b in enumerate(rest)}


class _WordIds(dict):
    """Token ids of words, little-endian unsigned 32-bit, looked up once each.

    Such a tokenizer takes a run of letters, with the space before it, as one
    unit, the marks that follow as another, and a single line break between words
    as a third; anything else goes through its whole encoder.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, _byte_letters()
        self.space = self.letters[ord(" ")]

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        bare = word[1:] if word[:1] == " " else word
        if bare.isalpha():
            plain = word.isascii()  # only its space is written differently
            tokens = self.model.tokenize(word.replace(" ", self.space) if plain else word.encode().decode("latin-1").translate(self.letters))
            found = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        elif (stem := bare.rstrip(_MARKS)).isalpha():
            marks = len(bare) - len(stem)
            found = self[word[:-marks]] + self[word[-marks:]]
        else:
            before, line_break, after = word.partition("\n")
            if line_break and before and after and not before[-1].isspace() and not after[0].isspace():
                found = self[before] + self[line_break] + self[after]
            else:
                found = self.encode(word)
        self[word] = found
        return found


def text_encoder(path: str) -> Callable[[str], bytes]:
    """Encode a text to token ids with a byte-level BPE tokenizer file.

    Such a tokenizer never merges across a space that follows a non-space, so
    a text is cut there and the ids of each word are remembered.
    """
    if path in _encoders:
        return _encoders[path]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    known = _WordIds(tokenizer)

    def encode(text: str) -> bytes:
        if "\0" in text or _WIDE_GAP.search(text) or any(s in text for s in specials):
            return known.encode(text)
        return b"".join(map(known.__getitem__, text.replace(" ", "\0 ").split("\0")))  # each word keeps its space

    return _encoders.setdefault(path, encode)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids) of every document's tokens and the end-of-text id.

    ``ids`` is binary, four little-endian bytes a token; without ``keep_ids`` it
    is NULL, so that only lengths and checksums leave the Python workers.
    Documents longer than ``capacity`` are cut into pieces of that length; the
    first may be shorter.  A NULL text counts as empty.
    """

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:binary>>")
    def cut(texts: pd.Series) -> pd.Series:
        encode, end, found = text_encoder(tokenizer_path), END_OF_TEXT.to_bytes(4, "little"), []
        for text in texts:
            ids = encode(text or "") + end
            n = len(ids) // 4
            bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
            parts = [(a, b - a, ids[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])]
            found.append([
                {"piece": i, "start": start, "length": length, "ids_crc32": zlib.crc32(part), "ids": part if keep_ids else None}
                for i, (start, length, part) in enumerate(parts)
            ])
        return pd.Series(found)

    return docs.select("doc_id", F.explode(cut("text")).alias("p")).select("doc_id", "p.*")


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths that leaves the least room, with the longest length in it."""
    longest = max(counts)
    reach, steps = 1 << longest, []
    limit = (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        copies = min(counts[length] - (length == longest), (capacity - longest) // length)
        for _ in range(copies):
            grown = reach | (reach << length) & limit
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach >> capacity & 1:
            break
    total, taken = reach.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """(combination of lengths, number of sequences filled so) until no piece is left."""
    left, plan = dict(counts), []
    while left:
        taken = fullest(left, capacity)
        times = min(left[length] // n for length, n in taken.items())
        plan.append((taken, times))
        for length, n in taken.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first number, copies a sequence, first sequence, offset) in order of number."""
    used, places, sequence = {}, {}, 0
    for taken, times in plan:
        offset = 0
        for length, n in sorted(taken.items(), reverse=True):
            places.setdefault(length, []).append((used.get(length, 0), n, sequence, offset))
            used[length] = used.get(length, 0) + n * times
            offset += length * n
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have a ``length`` from 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps.  ``pieces`` is read twice,
    so it should be stored.  Which of several pieces of one length goes where
    follows doc_id and piece.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places = _places(plan_sequences(counts, capacity))

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        lengths, numbers = lengths.to_numpy(), numbers.to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            table = places[int(length)]
            first, copies, start, base = table[np.searchsorted(table[:, 0], numbers[rows], side="right") - 1].T
            sequence[rows] = start + (numbers[rows] - first) // copies
            offset[rows] = base + (numbers[rows] - first) % copies * length
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    numbered = number_within(pieces, "length", ["doc_id", "piece"], "_number")
    return numbered.withColumn("_place", place("length", "_number")).select(*pieces.columns, "_place.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset for
    every row of ``docs`` (doc_id, text).
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, keep_ids=False)
    return pack(pieces.drop("ids").checkpoint(), capacity)
