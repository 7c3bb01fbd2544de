"""Pseudonyms that only the holder of a secret can work out."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # bytes SHA-256 takes in at a time


def pseudonym(c: Column, secret: str, kind: str) -> Column:
    """The HMAC-SHA256 of a text under ``secret``, as 64 hex digits; NULL stays NULL.

    Equal texts of one ``kind`` have equal pseudonyms.  A text has another one in each
    kind, so an email can't be matched to an id.  The key becomes part of the
    query plan: keep plans and event logs as safe as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{kind}:".encode()), c.cast("binary"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
