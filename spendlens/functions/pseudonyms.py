"""Keyed one-way pseudonyms (HMAC-SHA-256) from built-in hash functions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BLOCK = 64


def pseudonym(spark: SparkSession, value: Column, secret: str) -> Column:
    """The HMAC-SHA-256 of ``value`` as text under ``secret``, in hex; null for null.

    Equal values get equal pseudonyms; without the secret nobody can compute
    or check one. The padded keys reach the plan as a one-row table rather
    than as literals, so that query plans and event logs don't show them.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    pads = spark.createDataFrame([tuple(bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))], "inner binary, outer binary")
    inner = F.sha2(F.concat(pads.select("inner").scalar(), value.cast("string").cast("binary")), 256)
    return F.sha2(F.concat(pads.select("outer").scalar(), F.unhex(inner)), 256)
